"""Independent DuckDB statements of what the jobs compute, for testing.

Each constant is one SELECT over views named after the data folder's tables
(contract_rows, place_codes). They are written from the definitions, not from
the Spark plans, with plain global windows and sorts: clarity over scale.
"""

from __future__ import annotations

from flatstar.functions.cells import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_TOKENS}))"


def _nn(x: str) -> str:
    return f"(CASE WHEN {_missing(x)} THEN NULL ELSE {x} END)"


def _empty(x: str) -> str:
    return f"(CASE WHEN {_missing(x)} THEN '' ELSE {x} END)"


def _code(x: str) -> str:
    return f"(CASE WHEN strpos({x}, ' - ') > 0 THEN substr({x}, 1, strpos({x}, ' - ') - 1) ELSE {x} END)"


def _name(x: str) -> str:
    return f"(CASE WHEN strpos({x}, ' - ') > 0 THEN substr({x}, strpos({x}, ' - ') + 3) END)"


def _first_item(x: str) -> str:
    return f"(CASE WHEN strpos({x}, ' | ') > 0 THEN substr({x}, 1, strpos({x}, ' | ') - 1) ELSE {x} END)"


def _level(x: str, i: int) -> str:
    return f"string_split({x}, ', ')[{i + 1}]"


def _date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({x} AS DATE) END)"


def _price(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+([.][0-9]+)?') THEN try_cast({x} AS DECIMAL(18,2)) END)"


def _duration(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+([.]0+)?') THEN try_cast(split_part({x}, '.', 1) AS BIGINT) END)"


FIELDS = [
    "idcontrato", "tipoContrato", "tipoprocedimento", "objectoContrato", "adjudicante",
    "adjudicatarios", "dataPublicacao", "dataCelebracaoContrato", "precoContratual", "cpv",
    "prazoExecucao", "localExecucao", "fundamentacao", "ProcedimentoCentralizado", "DescrAcordoQuadro",
]


def _typed(c: str) -> str:
    v = _nn(c)
    if c in ("dataPublicacao", "dataCelebracaoContrato"):
        return _date(v)
    if c == "precoContratual":
        return _price(v)
    if c == "prazoExecucao":
        return _duration(v)
    return v


_FILLED = "filled AS (SELECT row_seq, " + ", ".join(f"{_empty(c)} AS {c}" for c in FIELDS) + " FROM contract_rows)"
_TYPED = "typed AS (SELECT row_seq, source_file, " + ", ".join(f"{_typed(c)} AS {c}" for c in FIELDS) + " FROM contract_rows)"
_FIRST = (
    "first AS (SELECT * FROM typed WHERE idcontrato IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY idcontrato ORDER BY row_seq) = 1)"
)
_STAGE = (
    "stage AS (SELECT row_seq, idcontrato, tipoContrato, tipoprocedimento, objectoContrato, dataPublicacao, "
    "dataCelebracaoContrato, precoContratual, prazoExecucao, fundamentacao, ProcedimentoCentralizado, DescrAcordoQuadro, "
    f"{_code('adjudicante')} AS idAdjudicante_FK, {_code('cpv')} AS CodigoCPV_FK, "
    f"{_level('localExecucao', 0)} AS Pais, {_level('localExecucao', 1)} AS Distrito, {_level('localExecucao', 2)} AS Concelho "
    "FROM filled)"
)
_SUPPLIER_ITEMS = (
    "sitems AS (SELECT row_seq, pos, idcontrato, " + _code("item") + " AS idAdjudicatario, " + _name("item")
    + " AS NomeAdjudicatario FROM (SELECT row_seq, " + _empty("idcontrato") + " AS idcontrato, "
    "unnest(string_split(" + _nn("adjudicatarios") + ", ' | ')) AS item, "
    "generate_subscripts(string_split(" + _nn("adjudicatarios") + ", ' | '), 1) - 1 AS pos FROM contract_rows "
    "WHERE NOT " + _missing("adjudicatarios") + ") WHERE " + _code("item") + " <> '')"
)
_PLACE_ITEMS = (
    "pitems AS (SELECT row_seq, pos, idcontrato, " + _level("item", 0) + " AS Pais, " + _level("item", 1)
    + " AS Distrito, " + _level("item", 2) + " AS Concelho FROM (SELECT row_seq, " + _empty("idcontrato")
    + " AS idcontrato, unnest(string_split(" + _empty("localExecucao") + ", ' | ')) AS item, "
    "generate_subscripts(string_split(" + _empty("localExecucao") + ", ' | '), 1) - 1 AS pos FROM contract_rows))"
)


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


def _numbered(source: str, cols: list[str], id_name: str, order: str = "row_seq") -> str:
    c = ", ".join(cols)
    return (
        f"SELECT row_number() OVER (ORDER BY f) AS {id_name}, {c} FROM "
        f"(SELECT {c}, min({order}) AS f FROM {source} GROUP BY ALL)"
    )


DIM_LOCATION = _numbered("stage", ["Pais", "Distrito", "Concelho"], "idLocalizacao")
DIM_TYPE = _numbered("filled", ["tipoContrato", "tipoprocedimento"], "idTipoContrato")
DIM_BASIS = _numbered("filled", ["fundamentacao"], "idFundamentacao")
DIM_LOCATION_CLEAN = _numbered("pitems", ["Pais", "Distrito", "Concelho"], "idLocalizacao", "(row_seq, pos)")

DIM_BUYER_SQL = _with(_FILLED) + (
    f"SELECT {_code('adjudicante')} AS idAdjudicante, arg_min_null({_name('adjudicante')}, row_seq) AS NomeAdjudicante "
    "FROM filled GROUP BY 1"
)
DIM_CPV_SQL = _with(_FILLED) + (
    f"SELECT {_code('cpv')} AS CodigoCPV, arg_min_null({_name('cpv')}, row_seq) AS DescricaoCPV FROM filled GROUP BY 1"
)
DIM_SUPPLIER_SQL = _with(_FILLED) + (
    f"SELECT {_code('adjudicatarios')} AS idAdjudicatario, arg_min_null({_name('adjudicatarios')}, row_seq) AS NomeAdjudicatario "
    f"FROM filled WHERE {_code('adjudicatarios')} <> '' GROUP BY 1"
)
BRIDGE_SUPPLIER_FIRST_SQL = _with(_FILLED) + (
    f"SELECT DISTINCT idcontrato, {_code('adjudicatarios')} AS idAdjudicatario FROM filled "
    f"WHERE {_code('adjudicatarios')} <> ''"
)
DIM_LOCATION_SQL = _with(_FILLED, _STAGE) + DIM_LOCATION
DIM_CONTRACT_TYPE_SQL = _with(_FILLED) + DIM_TYPE
DIM_LEGAL_BASIS_SQL = _with(_FILLED) + DIM_BASIS
STAGE_FIRST_NORMAL_FORM_SQL = _with(_FILLED, _STAGE) + "SELECT * FROM stage"
TYPED_CONTRACT_ROWS_SQL = _with(_TYPED) + "SELECT * FROM typed"
PREVIEW_FIRST_ROWS_SQL = "SELECT * FROM contract_rows ORDER BY row_seq LIMIT 5"


def _fact(place_source: str, locations: str) -> str:
    return _with(
        _FILLED,
        _STAGE,
        place_source,
        f"loc AS ({locations})",
        f"typ AS ({DIM_TYPE})",
        f"bas AS ({DIM_BASIS})",
    ) + (
        "SELECT s.idcontrato, s.objectoContrato, "
        f"{_date('s.dataPublicacao')} AS dataPublicacao, {_date('s.dataCelebracaoContrato')} AS dataCelebracaoContrato, "
        f"{_price('s.precoContratual')} AS precoContratual, {_duration('s.prazoExecucao')} AS prazoExecucao, "
        "s.ProcedimentoCentralizado, s.DescrAcordoQuadro, s.idAdjudicante_FK, s.CodigoCPV_FK, "
        "l.idLocalizacao, t.idTipoContrato, b.idFundamentacao "
        "FROM (SELECT * FROM fstage QUALIFY row_number() OVER (PARTITION BY idcontrato ORDER BY row_seq) = 1) s "
        "LEFT JOIN loc l ON l.Pais IS NOT DISTINCT FROM s.Pais AND l.Distrito IS NOT DISTINCT FROM s.Distrito "
        "AND l.Concelho IS NOT DISTINCT FROM s.Concelho "
        "LEFT JOIN typ t ON t.tipoContrato = s.tipoContrato AND t.tipoprocedimento = s.tipoprocedimento "
        "LEFT JOIN bas b ON b.fundamentacao = s.fundamentacao"
    )


FACT_CONTRACT_SQL = _fact("fstage AS (SELECT * FROM stage)", DIM_LOCATION)
FACT_CONTRACT_CLEAN_SQL = _fact(
    _PLACE_ITEMS + ", fstage AS (SELECT s.* EXCLUDE (Pais, Distrito, Concelho), "
    f"{_level(_first_item('f.localExecucao'), 0)} AS Pais, {_level(_first_item('f.localExecucao'), 1)} AS Distrito, "
    f"{_level(_first_item('f.localExecucao'), 2)} AS Concelho FROM stage s JOIN filled f USING (row_seq))",
    DIM_LOCATION_CLEAN,
)

DIM_SUPPLIER_CLEAN_SQL = _with(_SUPPLIER_ITEMS) + (
    "SELECT idAdjudicatario, arg_min_null(NomeAdjudicatario, (row_seq, pos)) AS NomeAdjudicatario FROM sitems GROUP BY 1"
)
BRIDGE_SUPPLIER_ALL_SQL = _with(_SUPPLIER_ITEMS) + "SELECT DISTINCT idcontrato, idAdjudicatario FROM sitems"
DIM_LOCATION_CLEAN_SQL = _with(_PLACE_ITEMS) + DIM_LOCATION_CLEAN
BRIDGE_LOCATION_SQL = _with(_PLACE_ITEMS, f"loc AS ({DIM_LOCATION_CLEAN})") + (
    "SELECT DISTINCT p.idcontrato, l.idLocalizacao FROM pitems p JOIN loc l ON l.Pais IS NOT DISTINCT FROM p.Pais "
    "AND l.Distrito IS NOT DISTINCT FROM p.Distrito AND l.Concelho IS NOT DISTINCT FROM p.Concelho"
)
DIM_DISTRICT_SQL = _with(_PLACE_ITEMS) + (
    "SELECT row_number() OVER (ORDER BY f) AS idDistrito, Pais, Distrito FROM "
    "(SELECT Pais, Distrito, min((row_seq, pos)) AS f FROM pitems WHERE Distrito IS NOT NULL GROUP BY ALL)"
)
DIM_MUNICIPALITY_SQL = _with(
    _PLACE_ITEMS,
    "d AS (SELECT row_number() OVER (ORDER BY f) AS idDistrito, Pais, Distrito FROM "
    "(SELECT Pais, Distrito, min((row_seq, pos)) AS f FROM pitems WHERE Distrito IS NOT NULL GROUP BY ALL))",
    "m AS (SELECT row_number() OVER (ORDER BY f) AS idConcelho, Pais, Distrito, Concelho FROM "
    "(SELECT Pais, Distrito, Concelho, min((row_seq, pos)) AS f FROM pitems WHERE Concelho IS NOT NULL GROUP BY ALL))",
) + (
    "SELECT m.idConcelho, d.idDistrito, m.Concelho FROM m LEFT JOIN d ON d.Pais IS NOT DISTINCT FROM m.Pais "
    "AND d.Distrito IS NOT DISTINCT FROM m.Distrito"
)
LOCATION_OFFICIAL_CODES_SQL = _with(_PLACE_ITEMS, f"loc AS ({DIM_LOCATION_CLEAN})") + (
    "SELECT l.idLocalizacao, l.Pais, l.Distrito, l.Concelho, c.place_code AS country_code, "
    "d.place_code AS district_code, m.place_code AS municipality_code FROM loc l "
    "LEFT JOIN place_codes c ON c.level = 'pais' AND c.country = l.Pais "
    "LEFT JOIN place_codes d ON d.level = 'distrito' AND d.country = l.Pais AND d.district = l.Distrito "
    "LEFT JOIN place_codes m ON m.level = 'concelho' AND m.country = l.Pais AND m.district = l.Distrito "
    "AND m.municipality = l.Concelho"
)

VALUE_BY_PLACE_AND_PROCEDURE_SQL = "WITH f AS (" + FACT_CONTRACT_SQL + "), " + (
    f"loc AS (WITH {_FILLED}, {_STAGE} {DIM_LOCATION}), typ AS (WITH {_FILLED} {DIM_TYPE}) "
    "SELECT l.Pais, l.Distrito, t.tipoprocedimento, count(*) AS contracts, "
    "CAST(sum(f.precoContratual) AS DECIMAL(28,2)) AS total_value FROM f "
    "JOIN loc l USING (idLocalizacao) JOIN typ t USING (idTipoContrato) GROUP BY ALL"
)

_CONTRACTS = _with(_TYPED, _FIRST)
_SUPPLIER_PAIRS = (
    "sp AS (SELECT DISTINCT idcontrato, precoContratual, " + _code("item") + " AS supplier_code FROM "
    "(SELECT idcontrato, precoContratual, unnest(string_split(adjudicatarios, ' | ')) AS item FROM first "
    "WHERE adjudicatarios IS NOT NULL) WHERE " + _code("item") + " <> '')"
)

TOP_BUYERS_BY_VALUE_SQL = _with(_TYPED, _FIRST, _FILLED) + (
    "SELECT CAST(row_number() OVER (ORDER BY total_value DESC, buyer_code) AS INT) AS rank, buyer_code, "
    "(SELECT arg_min_null(" + _name("adjudicante") + ", row_seq) FROM filled WHERE " + _code("adjudicante")
    + " = buyer_code) AS buyer_name, contracts, total_value FROM (SELECT "
    + _code("adjudicante") + " AS buyer_code, count(*) AS contracts, "
    "CAST(coalesce(sum(precoContratual), 0) AS DECIMAL(28,2)) AS total_value FROM first "
    "WHERE adjudicante IS NOT NULL GROUP BY 1) ORDER BY total_value DESC, buyer_code LIMIT 20"
)
TOP_SUPPLIERS_BY_VALUE_SQL = _with(_TYPED, _FIRST, _SUPPLIER_PAIRS, _SUPPLIER_ITEMS) + (
    "SELECT CAST(row_number() OVER (ORDER BY total_value DESC, supplier_code) AS INT) AS rank, supplier_code, "
    "(SELECT arg_min_null(NomeAdjudicatario, (row_seq, pos)) FROM sitems WHERE idAdjudicatario = supplier_code) AS supplier_name, "
    "contracts, total_value FROM (SELECT supplier_code, count(*) AS contracts, "
    "CAST(coalesce(sum(precoContratual), 0) AS DECIMAL(28,2)) AS total_value FROM sp GROUP BY 1) "
    "ORDER BY total_value DESC, supplier_code LIMIT 20"
)
BUYER_SUPPLIER_SPEND_SQL = _with(_TYPED, _FIRST, _SUPPLIER_PAIRS) + (
    f"SELECT {_code('f.adjudicante')} AS buyer_code, sp.supplier_code, count(*) AS contracts, "
    "CAST(coalesce(sum(sp.precoContratual), 0) AS DECIMAL(28,2)) AS total_value "
    "FROM sp JOIN first f USING (idcontrato) WHERE f.adjudicante IS NOT NULL GROUP BY 1, 2"
)
# Per buyer: supplier count, credited value, Herfindahl index and top supplier share.
SUPPLIER_CONCENTRATION_BY_BUYER_SQL = (
    "WITH s AS (" + BUYER_SUPPLIER_SPEND_SQL + "), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY buyer_code ORDER BY total_value DESC, supplier_code) AS rn FROM s), "
    "t AS (SELECT buyer_code, count(*) AS suppliers, sum(total_value) AS supplier_value, "
    "sum(CAST(total_value AS DOUBLE) * CAST(total_value AS DOUBLE)) AS sq, sum(CAST(total_value AS DOUBLE)) AS tot "
    "FROM s GROUP BY 1) "
    "SELECT t.buyer_code, t.suppliers, t.supplier_value, CASE WHEN tot > 0 THEN sq / (tot * tot) END AS hhi, "
    "r.supplier_code AS top_supplier_code, "
    "CASE WHEN tot > 0 THEN CAST(r.total_value AS DOUBLE) / tot END AS top_supplier_share "
    "FROM t JOIN r ON r.buyer_code = t.buyer_code AND r.rn = 1"
)
BUYER_PROCEDURE_MIX_SQL = _CONTRACTS + (
    "SELECT buyer_code, procedure, contracts, contracts / sum(contracts) OVER (PARTITION BY buyer_code) AS share FROM "
    f"(SELECT {_code('adjudicante')} AS buyer_code, tipoprocedimento AS procedure, count(*) AS contracts FROM first "
    "WHERE adjudicante IS NOT NULL GROUP BY 1, 2)"
)
FRAMEWORK_AGREEMENT_SPEND_SQL = _CONTRACTS + (
    f"SELECT DescrAcordoQuadro AS agreement, count(*) AS contracts, count(DISTINCT {_code('adjudicante')}) AS buyers, "
    "CAST(coalesce(sum(precoContratual), 0) AS DECIMAL(28,2)) AS total_value FROM first "
    "WHERE DescrAcordoQuadro IS NOT NULL GROUP BY 1"
)
CENTRALISED_SHARE_BY_BUYER_SQL = _CONTRACTS + (
    f"SELECT {_code('adjudicante')} AS buyer_code, count(*) AS contracts, "
    "count(*) FILTER (WHERE ProcedimentoCentralizado = 'Sim') AS centralised, "
    "(count(*) FILTER (WHERE ProcedimentoCentralizado = 'Sim')) / count(*) AS share "
    "FROM first WHERE adjudicante IS NOT NULL GROUP BY 1"
)
MULTI_SUPPLIER_CONTRACTS_SQL = _with(_TYPED, _FIRST, _SUPPLIER_PAIRS) + (
    "SELECT idcontrato, CAST(count(*) AS INT) AS supplier_count, list_sort(list(supplier_code)) AS supplier_codes, "
    "any_value(precoContratual) AS precoContratual FROM sp GROUP BY 1 HAVING count(*) >= 2"
)
DURATION_PROFILE_BY_TYPE_SQL = _CONTRACTS + (
    "SELECT tipoContrato, count(*) AS contracts, min(prazoExecucao) AS min_days, "
    "CAST(quantile_disc(prazoExecucao, 0.5) AS BIGINT) AS median_days, avg(prazoExecucao) AS mean_days, "
    "max(prazoExecucao) AS max_days FROM first WHERE prazoExecucao IS NOT NULL GROUP BY 1"
)

_MONTHLY = "monthly AS (SELECT date_trunc('month', dataPublicacao)::DATE AS month, count(*) AS contracts, " \
    "CAST(sum(precoContratual) AS DECIMAL(28,2)) AS total_value FROM first WHERE dataPublicacao IS NOT NULL GROUP BY 1)"
MONTHLY_CONTRACT_VALUE_SQL = _with(_TYPED, _FIRST, _MONTHLY) + "SELECT * FROM monthly"
MONTHLY_ACTIVE_BUYERS_SQL = _CONTRACTS + (
    f"SELECT date_trunc('month', dataPublicacao)::DATE AS month, count(DISTINCT {_code('adjudicante')}) AS active_buyers "
    "FROM first WHERE dataPublicacao IS NOT NULL GROUP BY 1"
)
MONTHLY_FRAMEWORK_SHARE_SQL = _CONTRACTS + (
    "SELECT month, active_buyers, framework_buyers, CASE WHEN active_buyers > 0 THEN framework_buyers / active_buyers END "
    f"AS share FROM (SELECT date_trunc('month', dataPublicacao)::DATE AS month, count(DISTINCT {_code('adjudicante')}) "
    f"AS active_buyers, count(DISTINCT CASE WHEN DescrAcordoQuadro IS NOT NULL THEN {_code('adjudicante')} END) "
    "AS framework_buyers FROM first WHERE dataPublicacao IS NOT NULL GROUP BY 1)"
)
MONTHLY_AVG_CONTRACT_VALUE_SQL = _CONTRACTS + (
    "SELECT date_trunc('month', dataPublicacao)::DATE AS month, count(precoContratual) AS priced_contracts, "
    "avg(CAST(precoContratual AS DOUBLE)) AS avg_value FROM first WHERE dataPublicacao IS NOT NULL GROUP BY 1"
)
MONTHLY_VALUE_CHANGE_SQL = _with(_TYPED, _FIRST, _MONTHLY) + (
    "SELECT m.month, m.total_value, p.total_value AS previous_total, "
    "CASE WHEN p.total_value <> 0 AND m.total_value IS NOT NULL THEN "
    "100.0 * (CAST(m.total_value AS DOUBLE) - CAST(p.total_value AS DOUBLE)) / CAST(p.total_value AS DOUBLE) END "
    "AS pct_change FROM monthly m LEFT JOIN monthly p ON p.month = m.month - INTERVAL 1 MONTH"
)
MONTHLY_VALUE_TREND_SQL = _with(_TYPED, _FIRST, _MONTHLY) + (
    "SELECT s.month::DATE AS month, coalesce(m.contracts, 0) AS contracts, "
    "CAST(coalesce(m.total_value, 0) AS DECIMAL(28,2)) AS total_value FROM "
    "(SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM monthly) s "
    "LEFT JOIN monthly m ON m.month = s.month::DATE"
)
PROCEDURE_SHARE_SQL = _CONTRACTS + (
    "SELECT tipoprocedimento AS procedure, count(*) AS contracts, 100.0 * count(*) / sum(count(*)) OVER () AS pct "
    "FROM first GROUP BY 1"
)
WEEKDAY_SIGNINGS_SQL = _CONTRACTS + (
    "SELECT d.weekday, d.weekday_name, coalesce(c.contracts, 0) AS contracts FROM (VALUES (1, 'Monday'), "
    "(2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) "
    "d(weekday, weekday_name) LEFT JOIN (SELECT isodow(dataCelebracaoContrato) AS weekday, count(*) AS contracts "
    "FROM first WHERE dataCelebracaoContrato IS NOT NULL GROUP BY 1) c USING (weekday)"
)
RECENT_CONTRACTS_SQL = _CONTRACTS + (
    f"SELECT idcontrato, dataPublicacao, {_name('adjudicante')} AS buyer_name, "
    f"{_name(_first_item('adjudicatarios'))} AS supplier_name, {_name('cpv')} AS cpv_description, precoContratual, "
    "tipoprocedimento AS procedure FROM first WHERE dataPublicacao IS NOT NULL "
    "ORDER BY dataPublicacao DESC, idcontrato LIMIT 5"
)
CPV_DIVISION_SHARE_SQL = _with(
    _TYPED,
    _FIRST,
    "per AS (SELECT CASE WHEN length(" + _code("cpv") + ") >= 2 THEN substr(" + _code("cpv") + ", 1, 2) END "
    "AS division, sum(precoContratual) AS v FROM first WHERE precoContratual IS NOT NULL GROUP BY 1)",
    "ranked AS (SELECT *, CASE WHEN division IS NOT NULL THEN row_number() OVER "
    "(PARTITION BY division IS NULL ORDER BY v DESC, division) END AS r FROM per)",
) + (
    "SELECT CASE WHEN r <= 4 THEN division ELSE 'Other' END AS division, CAST(sum(v) AS DECIMAL(28,2)) AS total_value, "
    "100.0 * CAST(sum(v) AS DOUBLE) / (SELECT CAST(sum(v) AS DOUBLE) FROM per) AS share_pct FROM ranked GROUP BY 1"
)

REPEATED_CONTRACT_IDS_SQL = (
    f"SELECT {_empty('idcontrato')} AS idcontrato, count(*) AS rows, "
    "count(DISTINCT (" + ", ".join(_nn(c) for c in FIELDS) + ")) AS versions, "
    "min(row_seq) AS first_row_seq, count(DISTINCT source_file) AS files FROM contract_rows GROUP BY 1 HAVING count(*) >= 2"
)
TYPED_VALUE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT row_seq, idcontrato, '{c}' AS field, {c} AS value FROM contract_rows "
    f"WHERE NOT {_missing(c)} AND {_typed(c)} IS NULL"
    for c in ("dataPublicacao", "dataCelebracaoContrato", "precoContratual", "prazoExecucao")
)

_OTHER = [c for c in FIELDS if c != "idcontrato"]

CONFLICTING_CONTRACT_VERSIONS_SQL = _with(
    "r AS (SELECT row_seq, " + _empty("idcontrato") + " AS idcontrato, "
    + ", ".join(f"{_nn(c)} AS {c}" for c in _OTHER) + " FROM contract_rows)",
    "rep AS (SELECT idcontrato FROM r GROUP BY 1 HAVING count(*) > 1)",
    "longf AS (" + " UNION ALL ".join(
        f"SELECT row_seq, idcontrato, '{c}' AS field, {c} AS value FROM r WHERE idcontrato IN (SELECT idcontrato FROM rep)"
        for c in _OTHER
    ) + ")",
) + (
    "SELECT idcontrato, field, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values, "
    "arg_min_null(value, row_seq) AS first_value, arg_max_null(value, row_seq) AS last_value FROM longf GROUP BY 1, 2 "
    "HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1"
)

DEPENDENCY_VIOLATIONS_SQL = _with(_FILLED, _STAGE) + " UNION ALL ".join(
    [
        f"SELECT 'buyer_name' AS dependency, {_code('adjudicante')} AS lhs_value, count(DISTINCT ({_name('adjudicante')},)) "
        "AS rhs_values FROM filled GROUP BY 2 HAVING count(DISTINCT (" + _name("adjudicante") + ",)) > 1",
        f"SELECT 'cpv_description', {_code('cpv')}, count(DISTINCT ({_name('cpv')},)) FROM filled GROUP BY 2 "
        f"HAVING count(DISTINCT ({_name('cpv')},)) > 1",
        f"SELECT 'supplier_name', {_code('adjudicatarios')}, count(DISTINCT ({_name('adjudicatarios')},)) FROM filled "
        f"WHERE {_code('adjudicatarios')} <> '' GROUP BY 2 HAVING count(DISTINCT ({_name('adjudicatarios')},)) > 1",
        "SELECT 'district_country', Distrito, count(DISTINCT (Pais,)) FROM stage WHERE Distrito IS NOT NULL GROUP BY 2 "
        "HAVING count(DISTINCT (Pais,)) > 1",
        "SELECT 'contract_row', idcontrato, count(DISTINCT (" + ", ".join(_OTHER) + ")) FROM filled GROUP BY 2 "
        "HAVING count(DISTINCT (" + ", ".join(_OTHER) + ")) > 1",
    ]
)

_PAIRS_CARD = (
    "SELECT '{name}' AS relationship, (SELECT max(n) FROM (SELECT count(*) AS n FROM p GROUP BY l)) AS max_right_per_left, "
    "(SELECT max(n) FROM (SELECT count(*) AS n FROM p GROUP BY r)) AS max_left_per_right"
)


def _cardinality(name: str, pairs: str, *ctes: str) -> str:
    body = _PAIRS_CARD.format(name=name)
    return f"(WITH {', '.join([*ctes, f'p AS (SELECT DISTINCT l, r FROM ({pairs}) WHERE r <> {chr(39)}{chr(39)})'])} {body})"


RELATIONSHIP_CARDINALITY_SQL = (
    "SELECT relationship, coalesce(max_right_per_left, 0) AS max_right_per_left, "
    "coalesce(max_left_per_right, 0) AS max_left_per_right, CASE WHEN coalesce(max_right_per_left, 0) <= 1 AND "
    "coalesce(max_left_per_right, 0) <= 1 THEN '1:1' WHEN coalesce(max_right_per_left, 0) <= 1 THEN 'N:1' "
    "WHEN coalesce(max_left_per_right, 0) <= 1 THEN '1:N' ELSE 'M:N' END AS kind FROM ("
    + " UNION ALL ".join(
        [
            _cardinality("contract_buyer", "SELECT idcontrato AS l, idAdjudicante_FK AS r FROM stage", _FILLED, _STAGE),
            _cardinality("contract_cpv", "SELECT idcontrato AS l, CodigoCPV_FK AS r FROM stage", _FILLED, _STAGE),
            _cardinality("contract_supplier", "SELECT idcontrato AS l, idAdjudicatario AS r FROM sitems", _SUPPLIER_ITEMS),
            _cardinality(
                "contract_location",
                "SELECT DISTINCT p.idcontrato AS l, CAST(l.idLocalizacao AS VARCHAR) AS r FROM pitems p JOIN loc l "
                "ON l.Pais IS NOT DISTINCT FROM p.Pais AND l.Distrito IS NOT DISTINCT FROM p.Distrito "
                "AND l.Concelho IS NOT DISTINCT FROM p.Concelho",
                _PLACE_ITEMS,
                f"loc AS ({DIM_LOCATION_CLEAN})",
            ),
        ]
    )
    + ")"
)

LOAD_ROW_COUNTS_SQL = " UNION ALL ".join(
    [
        "SELECT 'contract_rows' AS table_name, count(*) AS rows FROM contract_rows",
        f"SELECT 'T_FATO_CONTRATO', count(*) FROM ({FACT_CONTRACT_SQL})",
        f"SELECT 'T_ADJUDICANTE', count(*) FROM ({DIM_BUYER_SQL})",
        f"SELECT 'T_ADJUDICATARIO', count(*) FROM ({DIM_SUPPLIER_SQL})",
        f"SELECT 'T_CPV', count(*) FROM ({DIM_CPV_SQL})",
        f"SELECT 'T_CONTRATO_ADJUDICATARIO', count(*) FROM ({BRIDGE_SUPPLIER_FIRST_SQL})",
        f"SELECT 'T_LOCALIZACAO', count(*) FROM ({DIM_LOCATION_SQL})",
        f"SELECT 'T_TIPO_CONTRATO', count(*) FROM ({DIM_CONTRACT_TYPE_SQL})",
        f"SELECT 'T_FUNDAMENTACAO', count(*) FROM ({DIM_LEGAL_BASIS_SQL})",
    ]
)

KPI_PANEL_SQL = _CONTRACTS.rstrip() + (
    ", m AS (SELECT date_trunc('month', dataPublicacao)::DATE AS month, CAST(sum(precoContratual) AS DECIMAL(28,2)) AS total_value, "
    f"count(DISTINCT {_code('adjudicante')}) AS active_buyers, "
    f"count(DISTINCT CASE WHEN DescrAcordoQuadro IS NOT NULL THEN {_code('adjudicante')} END) AS fb, "
    "avg(CAST(precoContratual AS DOUBLE)) AS avg_value FROM first WHERE dataPublicacao IS NOT NULL GROUP BY 1) "
    "SELECT m.month, m.total_value, CASE WHEN p.total_value <> 0 AND m.total_value IS NOT NULL THEN "
    "100.0 * (CAST(m.total_value AS DOUBLE) - CAST(p.total_value AS DOUBLE)) / CAST(p.total_value AS DOUBLE) END AS pct_change, "
    "m.active_buyers, CASE WHEN m.active_buyers > 0 THEN m.fb / m.active_buyers END AS framework_share, m.avg_value "
    "FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 MONTH ORDER BY m.month DESC LIMIT 1"
)

UNMATCHED_PLACES_SQL = _with(
    _PLACE_ITEMS,
    f"loc AS ({DIM_LOCATION_CLEAN})",
    "coded AS (SELECT l.*, c.place_code AS cc, d.place_code AS dc, m.place_code AS mc FROM loc l "
    "LEFT JOIN place_codes c ON c.level = 'pais' AND c.country = l.Pais "
    "LEFT JOIN place_codes d ON d.level = 'distrito' AND d.country = l.Pais AND d.district = l.Distrito "
    "LEFT JOIN place_codes m ON m.level = 'concelho' AND m.country = l.Pais AND m.district = l.Distrito "
    "AND m.municipality = l.Concelho)",
    "br AS (SELECT DISTINCT p.idcontrato, l.idLocalizacao FROM pitems p JOIN loc l ON l.Pais IS NOT DISTINCT FROM p.Pais "
    "AND l.Distrito IS NOT DISTINCT FROM p.Distrito AND l.Concelho IS NOT DISTINCT FROM p.Concelho)",
) + (
    "SELECT c.idLocalizacao, c.Pais, c.Distrito, c.Concelho, CASE WHEN cc IS NULL THEN 'pais' "
    "WHEN Distrito IS NOT NULL AND dc IS NULL THEN 'distrito' ELSE 'concelho' END AS failed_level, "
    "(SELECT count(DISTINCT idcontrato) FROM br WHERE br.idLocalizacao = c.idLocalizacao) AS contracts FROM coded c "
    "WHERE cc IS NULL OR (Distrito IS NOT NULL AND dc IS NULL) OR (Concelho IS NOT NULL AND mc IS NULL)"
)

CONTRACTS_WIDE_SQL = _with(
    _FILLED,
    _STAGE,
    f"f AS ({FACT_CONTRACT_SQL})",
    f"loc AS ({DIM_LOCATION})",
    f"typ AS ({DIM_TYPE})",
    f"bas AS ({DIM_BASIS})",
    "b AS (SELECT " + _code("adjudicante") + " AS idAdjudicante, arg_min_null(" + _name("adjudicante")
    + ", row_seq) AS NomeAdjudicante FROM filled GROUP BY 1)",
    "c AS (SELECT " + _code("cpv") + " AS CodigoCPV, arg_min_null(" + _name("cpv") + ", row_seq) AS DescricaoCPV FROM filled GROUP BY 1)",
    "s AS (SELECT idcontrato, list_sort(list(DISTINCT " + _code("adjudicatarios") + ")) AS supplier_codes FROM filled "
    "WHERE " + _code("adjudicatarios") + " <> '' GROUP BY 1)",
) + (
    "SELECT f.idcontrato, f.dataPublicacao, f.precoContratual, b.NomeAdjudicante, c.DescricaoCPV, l.Pais, l.Distrito, "
    "l.Concelho, t.tipoContrato, t.tipoprocedimento, ba.fundamentacao, coalesce(s.supplier_codes, []::VARCHAR[]) AS supplier_codes "
    "FROM f LEFT JOIN b ON b.idAdjudicante = f.idAdjudicante_FK LEFT JOIN c ON c.CodigoCPV = f.CodigoCPV_FK "
    "LEFT JOIN loc l USING (idLocalizacao) LEFT JOIN typ t USING (idTipoContrato) LEFT JOIN bas ba USING (idFundamentacao) "
    "LEFT JOIN s USING (idcontrato)"
)

APPROX_TOP_CPV_CODES_SQL = _CONTRACTS + (
    f"SELECT {_code('cpv')} AS cpv_code, count(*) AS contracts_estimate FROM first WHERE cpv IS NOT NULL GROUP BY 1 "
    "HAVING count(*) >= 0.01 * (SELECT count(*) FROM first WHERE cpv IS NOT NULL)"
)

FRAMEWORK_EXPIRY_EXPOSURE_SQL = _with(_TYPED, _FIRST) + (
    "SELECT agreement_code, month, contracts, total_value, CASE WHEN all_value <> 0 THEN total_value::DOUBLE / all_value::DOUBLE END AS share, "
    "end_date, CAST(date_diff('month', month, end_date) AS INT) AS months_left FROM "
    "(SELECT *, sum(total_value) OVER (PARTITION BY month) AS all_value FROM "
    f"(SELECT {_code('DescrAcordoQuadro')} AS agreement_code, date_trunc('month', dataPublicacao)::DATE AS month, count(*) AS contracts, "
    "CAST(coalesce(sum(precoContratual), 0) AS DECIMAL(28,2)) AS total_value FROM first "
    "WHERE dataPublicacao IS NOT NULL AND DescrAcordoQuadro IS NOT NULL GROUP BY 1, 2)) "
    "LEFT JOIN framework_agreements USING (agreement_code)"
)
SPLIT_AWARD_SUSPECTS_SQL = _with(_TYPED, _FIRST) + (
    "SELECT buyer_code, cpv_code, min(d) AS first_date, max(d) AS last_date, count(*) AS contracts, "
    "CAST(sum(p) AS DECIMAL(28,2)) AS total_value, list_sort(list(idcontrato)) AS contract_ids FROM "
    "(SELECT *, count(*) FILTER (WHERE before IS NULL OR d - before > 7) OVER (PARTITION BY buyer_code, cpv_code ORDER BY d, idcontrato) AS run FROM "
    "(SELECT *, lag(d) OVER (PARTITION BY buyer_code, cpv_code ORDER BY d, idcontrato) AS before FROM "
    f"(SELECT idcontrato, dataPublicacao::DATE AS d, precoContratual AS p, {_code('adjudicante')} AS buyer_code, {_code('cpv')} AS cpv_code "
    "FROM first WHERE dataPublicacao IS NOT NULL AND adjudicante IS NOT NULL AND cpv IS NOT NULL "
    "AND precoContratual >= 15000 AND precoContratual < 20000))) GROUP BY buyer_code, cpv_code, run HAVING count(*) >= 2"
)

_OTHERS = [c for c in FIELDS if c != "idcontrato"]
CONTRACT_HISTORY_SQL = _with(
    f"cells AS (SELECT {', '.join(f'{_nn(c)} AS {c}' for c in FIELDS)}, row_seq, ingested_at FROM contract_rows)",
    f"marked AS (SELECT *, lag(row({', '.join(_OTHERS)})) OVER w IS DISTINCT FROM row({', '.join(_OTHERS)}) OR lag(row_seq) OVER w IS NULL AS new "
    "FROM cells WHERE idcontrato IS NOT NULL WINDOW w AS (PARTITION BY idcontrato ORDER BY row_seq))",
) + (
    "SELECT idcontrato, CAST(row_number() OVER w AS INTEGER) AS version, row_seq, ingested_at AS valid_from, "
    f"lead(ingested_at) OVER w AS valid_to, {', '.join(_OTHERS)} FROM marked WHERE new WINDOW w AS (PARTITION BY idcontrato ORDER BY row_seq)"
)

SUSPICIOUS_PRICES_SQL = _with(
    _TYPED,
    _FIRST,
    f"priced AS (SELECT idcontrato, CASE WHEN length({_code('cpv')}) >= 2 THEN substr({_code('cpv')}, 1, 2) END AS division, "
    "precoContratual FROM first WHERE precoContratual IS NOT NULL)",
    "medians AS (SELECT division, quantile_disc(precoContratual, 0.5) AS m FROM priced GROUP BY 1)",
) + (
    "SELECT idcontrato, p.division, precoContratual, m AS division_median, CASE WHEN precoContratual < 0 THEN 'negative' ELSE 'huge' END AS reason "
    "FROM priced p JOIN medians q ON p.division IS NOT DISTINCT FROM q.division "
    "WHERE precoContratual < 0 OR (m > 0 AND CAST(precoContratual AS DECIMAL(28,2)) >= 1000 * CAST(m AS DECIMAL(28,2)))"
)

MONTHLY_COMMITMENTS_SQL = _with(
    _TYPED,
    _FIRST,
    f"runs AS (SELECT idcontrato, {_code('adjudicante')} AS buyer_code, dataCelebracaoContrato AS s, CAST(prazoExecucao AS INTEGER) AS d, "
    "CAST(precoContratual AS DOUBLE) AS p FROM first WHERE prazoExecucao BETWEEN 1 AND 36500 AND dataCelebracaoContrato IS NOT NULL "
    "AND precoContratual IS NOT NULL AND DATE '9999-12-31' - dataCelebracaoContrato >= prazoExecucao - 1)",
    "days AS (SELECT idcontrato, buyer_code, p, d, CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(s + d - 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM runs)",
    "months AS (SELECT idcontrato, buyer_code, CAST(date_trunc('month', day) AS DATE) AS month, any_value(p) * count(*) / any_value(d) AS part FROM days GROUP BY 1, 2, 3)",
) + (
    "SELECT buyer_code, month, count(*) AS contracts, sum(part) AS committed_value FROM months GROUP BY 1, 2"
)
