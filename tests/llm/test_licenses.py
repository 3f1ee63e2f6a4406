import textwrap

from flatstar.llm.licenses import full_texts, known_texts, licensed


def test_equal_texts_are_found_whatever_their_spelling(spark):
    texts = {
        1: "LICENSED under the apache licence version 2.0", 2: "// Copyright 2020 Someone\n// Released under the MIT License.\n\ncode\n",
        3: "We talk about the MIT License here.", 4: None, 5: "", 6: "Copyright (c) 2021 X\n(c) Y\nLicensed under\nCC BY 4.0.", 7: "text\n\nAll rights\nreserved.\n \nmore",
        8: "x" * 200_000,
    }
    rows = [(i, t, "d") for i, t in texts.items()] + [(1, texts[1], "d"), (None, "All rights reserved", "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    got = {(r.doc_id, r.license_id, r.whole) for r in licensed(df, known_texts(spark)).collect()}
    assert got == {
        (1, "Apache-2.0", True), (2, "MIT", False), (6, "CC-BY-4.0", True), (7, "all rights reserved", False), (None, "all rights reserved", True),
    }
    assert licensed(df.limit(0), known_texts(spark)).count() == 0
    assert licensed(df, known_texts(spark).limit(0)).count() == 0


def test_full_texts_are_found_alone_and_within_documents(spark):
    full = {}
    for name, text in full_texts():
        full[name] = max(full.get(name, ""), text, key=len)
    wrapped = lambda name, width: "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in full[name].split("\n\n"))
    comment = "\n".join(f" * {line}" for line in wrapped("BSD-3-Clause", 60).splitlines())
    texts = {
        1: full["MIT"], 2: full["Apache-2.0"], 3: f"The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n{wrapped('MIT', 50)}\n\nMore text.",
        4: f"/*\n * Copyright 2019 Someone. All rights reserved.\n *\n{comment}\n */\ncode", 5: f"Notes\n\n{full['GPL-3.0']}\n\nend", 6: full["MIT"][:500],
    }
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {(r.doc_id, r.license_id, r.whole) for r in licensed(df, known_texts(spark)).collect()}
    assert got == {(1, "MIT", True), (2, "Apache-2.0", True), (3, "MIT", False), (4, "BSD-3-Clause", False), (5, "GPL-3.0", False)}
