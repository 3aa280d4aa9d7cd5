import textwrap
from importlib import resources

from wattlake.llm.license_scan import find_licenses, known_licenses
from wattlake.llm.license_texts import TEXTS


def found(spark, *texts, **options):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licenses for r in find_licenses(df, **options).orderBy("row_id").collect()]


def test_texts_notices_and_their_variants(spark):
    mit = TEXTS["MIT"]
    assert found(
        spark, mit, f"Copyright (c) 2020 A. Person\n\n{mit.upper().replace('WITHOUT RESTRICTION', 'WITHOUT\nRESTRICTION')}", mit[:-20],
        f"# code\n\n{TEXTS['ISC']}\n\nint x;", "Some prose.\nreleased under THE mit licence\nMore prose.", "He was released under the MIT License of old.", None, "",
    ) == [["MIT"], ["MIT"], [], ["ISC"], ["MIT"], [], [], []]


def test_wrapped_headers_in_comments(spark):
    def commented(name, mark):
        lines = [line for p in TEXTS[name].split("\n\n") for line in [*textwrap.wrap(p, 70), ""]][:-1]
        text = "\n".join(lines).replace("\n\n2. ", "\n2. ")  # items often follow each other directly
        return "\n".join(f"{mark} {line}".rstrip() for line in ["Copyright (c) 2020 A. Person", "", *text.split("\n")])

    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Apache-2.0"]
    blocks = [f"/*\n{commented(n, ' *')}\n */\nint x;\nint y;" for n in names]
    closed = [f"int w;\n/*\n{commented(n, ' *')} */\nint x;" for n in names]
    hashes = [f"#!/bin/sh\n{commented(n, '#')}\nimport os\nimport sys" for n in names]
    slashes = [f"{commented(n, '//')}\npackage main" for n in names]
    for texts in (blocks, closed, hashes, slashes):
        assert [set(f) >= {n} for f, n in zip(found(spark, *texts), names)] == [True] * len(names)


def test_full_texts_and_usual_headers(spark):
    files = sorted(resources.files("wattlake.llm").joinpath("licenses").iterdir(), key=lambda f: f.name)
    texts = [f.read_text("utf-8") for f in files]
    rewrapped = ["\n\n".join(textwrap.fill(p, 60) for p in t.split("\n\n")) for t in texts]
    for name, *licenses in zip([f.name.removesuffix(".txt") for f in files], found(spark, *texts), found(spark, *rewrapped)):
        assert all(name in f for f in licenses), name
    header = """/* A program.
 * Copyright (C) 2020 A. Person
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful. */"""
    cc = "This work is licensed under a Creative Commons\nAttribution-ShareAlike 3.0 Unported License."
    headers = [header.format("General Public License", 2), header.format("General Public License", 3), header.format("Affero General Public License", 3), cc]
    assert found(spark, *headers, texts[0][:5000]) == [["GPL-2.0"], ["GPL-3.0"], ["AGPL-3.0"], ["CC-BY-SA-3.0"], []]


def test_own_texts(spark):
    known = known_licenses(spark, {"House": ["Use it in favour of all.\n\nAsk first."]})
    assert found(spark, "use it, in favor of ALL\n\nask first", "Ask first.", known=known) == [["House"], []]


def test_every_planted_notice_is_found(prose):
    scanned = find_licenses(prose).join(prose.selectExpr("doc_id AS row_id", "text"), "row_id")
    assert scanned.where("text LIKE '%icensed under%' OR text LIKE '%icense.%'").where("size(licenses) = 0").count() == 0
    assert scanned.where("size(licenses) > 0 AND NOT lower(text) RLIKE 'licen[sc]e|rights reserved'").count() == 0


def test_odd_rows(odd_docs, no_docs):
    assert [r.licenses for r in find_licenses(odd_docs).collect()] == [[]] * odd_docs.count()
    assert find_licenses(no_docs).count() == 0
