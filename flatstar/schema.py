"""Field lists and table declarations shared across the package."""

from __future__ import annotations

# The 15 fields of a contract export record, in export order.
SOURCE_FIELDS = [
    "idcontrato",
    "tipoContrato",
    "tipoprocedimento",
    "objectoContrato",
    "adjudicante",
    "adjudicatarios",
    "dataPublicacao",
    "dataCelebracaoContrato",
    "precoContratual",
    "cpv",
    "prazoExecucao",
    "localExecucao",
    "fundamentacao",
    "ProcedimentoCentralizado",
    "DescrAcordoQuadro",
]

# The eleven fields copied unchanged into the first-normal-form stage.
BASE_FIELDS = [
    "idcontrato",
    "tipoContrato",
    "tipoprocedimento",
    "objectoContrato",
    "dataPublicacao",
    "dataCelebracaoContrato",
    "precoContratual",
    "prazoExecucao",
    "fundamentacao",
    "ProcedimentoCentralizado",
    "DescrAcordoQuadro",
]

DATE_FIELDS = ["dataPublicacao", "dataCelebracaoContrato"]
PRICE_FIELD = "precoContratual"
DURATION_FIELD = "prazoExecucao"

# Declared star tables: (column, type, flag) where flag is "*" for a
# primary-key column, "!" for another required column and "" otherwise.
STAR_TABLES: dict[str, list[tuple[str, str, str]]] = {
    "T_FATO_CONTRATO": [
        ("idcontrato", "string", "*"),
        ("objectoContrato", "string", ""),
        ("dataPublicacao", "date", ""),
        ("dataCelebracaoContrato", "date", ""),
        ("precoContratual", "decimal(18,2)", ""),
        ("prazoExecucao", "bigint", ""),
        ("ProcedimentoCentralizado", "string", ""),
        ("DescrAcordoQuadro", "string", ""),
        ("idAdjudicante_FK", "string", ""),
        ("CodigoCPV_FK", "string", ""),
        ("idLocalizacao", "bigint", ""),
        ("idTipoContrato", "bigint", ""),
        ("idFundamentacao", "bigint", ""),
    ],
    "T_ADJUDICANTE": [
        ("idAdjudicante", "string", "*"),
        ("NomeAdjudicante", "string", "!"),
    ],
    "T_ADJUDICATARIO": [
        ("idAdjudicatario", "string", "*"),
        ("NomeAdjudicatario", "string", "!"),
    ],
    "T_CPV": [
        ("CodigoCPV", "string", "*"),
        ("DescricaoCPV", "string", ""),
    ],
    "T_CONTRATO_ADJUDICATARIO": [
        ("idcontrato", "string", "*"),
        ("idAdjudicatario", "string", "*"),
    ],
    "T_LOCALIZACAO": [
        ("idLocalizacao", "bigint", "*"),
        ("Pais", "string", ""),
        ("Distrito", "string", ""),
        ("Concelho", "string", ""),
    ],
    "T_TIPO_CONTRATO": [
        ("idTipoContrato", "bigint", "*"),
        ("tipoContrato", "string", "!"),
        ("tipoprocedimento", "string", "!"),
    ],
    "T_FUNDAMENTACAO": [
        ("idFundamentacao", "bigint", "*"),
        ("fundamentacao", "string", "!"),
    ],
}

# Foreign keys of the star: (child table, child column, parent table, parent column).
STAR_REFERENCES = [
    ("T_FATO_CONTRATO", "idAdjudicante_FK", "T_ADJUDICANTE", "idAdjudicante"),
    ("T_FATO_CONTRATO", "CodigoCPV_FK", "T_CPV", "CodigoCPV"),
    ("T_FATO_CONTRATO", "idLocalizacao", "T_LOCALIZACAO", "idLocalizacao"),
    ("T_FATO_CONTRATO", "idTipoContrato", "T_TIPO_CONTRATO", "idTipoContrato"),
    ("T_FATO_CONTRATO", "idFundamentacao", "T_FUNDAMENTACAO", "idFundamentacao"),
    ("T_CONTRATO_ADJUDICATARIO", "idcontrato", "T_FATO_CONTRATO", "idcontrato"),
    ("T_CONTRATO_ADJUDICATARIO", "idAdjudicatario", "T_ADJUDICATARIO", "idAdjudicatario"),
]


def ddl(columns: list[tuple[str, str, str]]) -> str:
    """Spark DDL column list for a declared table."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype, _ in columns)
