"""Tests that license detection tolerates formatting changes but rejects wording changes."""

import random
import re
import textwrap

from pyspark.sql.functions import lit

from tapewire.llm import jobs, licenses
from tapewire.llm.known_licenses import get_known_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_docs_df,
    generate_text,
)

MIT = get_known_licenses()[0][1]


def scan_licenses(docs_df, catalogue_df=None) -> dict:
    return {
        doc_id: tuple(row[1:])
        for doc_id, row in collect_by_id(
            licenses.detect_licenses(docs_df, catalogue_df)
        ).items()
    }


def test_ignores_formatting_but_rejects_wording_changes(spark):
    # The copyright holders are fictional.
    commented = "\r\n".join(f" * {line}" for line in MIT.upper().splitlines())
    texts = [
        f"MIT License\n\nCopyright (c) 2021 Ada Example\n\n{MIT}\n",
        f"/* © Example Ltd\r\n * All rights reserved.\r\n{commented} */",
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“"),
        MIT.replace("copyright notice and", "\ncopyright notice and"),
        MIT.replace("free of charge", "for a fee"),
        f"{generate_text(1, 200_000)}\nLICENCED under the Apache Licence version 2.0\nAll rights reserved",
        "Hi.\n\nThis work is licensed under the GNU General\nPublic License, version 3.\n\nMore.",
        "It was never released under the MIT License.",
    ]
    assert scan_licenses(documents(spark, texts)) == {
        **dict.fromkeys(range(4), (["MIT"], ["MIT"])),
        4: ([], []),
        5: (["Apache-2.0", "LicenseRef-All-Rights-Reserved"], []),
        6: (["GPL-3.0"], []),
        7: ([], []),
    }


def test_matches_real_world_layouts_and_detects_added_terms(spark):
    # The copyright holders are fictional.
    holders = ", ".join(f"Dr. Holder{i} Q. Example" for i in range(300))

    def make_mit_text(holder: str) -> str:
        return MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", holder)

    full_matches = [
        "Copyright 2020 Ada. Licensed under the MIT License.",
        f"Copyright (c) 2020 Example Inc. {' '.join(MIT.split())}",
        f"MIT License Copyright (c) 2020 Ada {' '.join(MIT.split())}",
        f"Copyright (c) Example Inc. and its affiliates <a@example.org>.\n\n{MIT}",
        f"Copyright 2020 {holders}\n\n{make_mit_text(holders.upper())}",
    ]
    embedded_matches = [
        f"{MIT}\n\nimport os\n\nprint(os.name)",
        f"/*\n{MIT}\n*/\nint x;\n" * 200,
        f"Copyright 2020 Ada. Commercial use is forbidden.\n\n{MIT}",
        f"COPYRIGHT 2020 ADA - NOT FOR RESALE\n\n{MIT}",
    ]
    non_matches = [
        f"Copyright 2020 Ada\n\n{make_mit_text('ADA, WHO IS OWED A FEE FOR EACH COPY,')}",
        f"Copyright 2020 Ada\n\n{make_mit_text('GRACE')}",
        f"{MIT} Except in Europe.",
        MIT.replace("\n\nTHE SOFTWARE", "\n\nDo not sell it.\n\nTHE SOFTWARE"),
    ]
    expected = [(["MIT"], ["MIT"])] * 5 + [(["MIT"], [])] * 4 + [([], [])] * 4
    assert scan_licenses(
        documents(spark, full_matches + embedded_matches + non_matches)
    ) == dict(enumerate(expected))


def reference_license_scan(
    text: str, license_by_text: dict[str, str]
) -> tuple[list, list]:
    """Look up every contiguous span of lines, assuming a copyright statement fills its line."""
    lines = [
        line
        for line in text.split("\n")
        if plain(line) and not re.search(r"\b20\d\d", line)
    ]
    spans = (
        "".join(lines[start:end])
        for end in range(len(lines) + 1)
        for start in range(end)
    )
    full_match = license_by_text.get(plain("".join(lines)))
    return sorted({license_by_text.get(plain(span)) for span in spans} - {None}), (
        [full_match] if full_match else []
    )


def plain(text: str) -> str:
    normalized = re.sub(r"[\W_]+", "", text.lower().replace("&", "and"))
    for variant, canonical in licenses.EQUIVALENT_SPELLINGS.items():
        normalized = normalized.replace(variant, canonical)
    return normalized


def test_generated_variants_match_brute_force_scan(spark):
    rng = random.Random(0)
    catalogue = get_known_licenses()

    def generate_variant() -> str:
        words = rng.choice(rng.choice([catalogue[:38], catalogue]))[1].split()
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = rng.choice(["", "never"])
        text = " ".join(words).replace("icense", rng.choice(["icense", "icence"]))
        text = text.replace(" and ", rng.choice([" and ", " & "]))
        text = rng.choice([text, text.upper()])
        comment_prefix = rng.choice(["", "# ", " * "])
        lines = textwrap.wrap(text, rng.choice([12 if len(text) < 200 else 70, 5000]))
        return rng.choice(["\n", "\r\n", "\n\n"]).join(
            comment_prefix + line for line in lines
        )

    def generate_document(seed: int) -> str:
        parts = [
            generate_variant(),
            *rng.sample(
                [generate_variant(), generate_text(seed, 9, 99)], rng.randrange(3)
            ),
        ]
        body = "\n".join(rng.sample(parts, len(parts)))
        return body + rng.choice(
            ["", "\n© 2021 Ada Example", "\n// Copyright 2019-2024, Ada"]
        )

    texts = list(map(generate_document, range(200)))
    license_by_text = {plain(text): name for name, text in catalogue}
    expected = {
        doc_id: reference_license_scan(text, license_by_text)
        for doc_id, text in enumerate(texts)
    }
    assert scan_licenses(documents(spark, texts)) == expected
    assert {
        (bool(matches), bool(full_matches))
        for matches, full_matches in expected.values()
    } == {(False, False), (True, False), (True, True)}


def test_custom_catalogue_with_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr(licenses, "_MOST_BROADCAST_DIGESTS", 0)
    catalogue_rows = [
        ("A", "Use it freely."),
        ("B", "use it, FREELY"),
        ("C", "?!"),
        ("D", None),
    ]
    catalogue_df = spark.createDataFrame(
        catalogue_rows, "license_id string, text string"
    )
    docs_df = documents(spark, ["Use it\nfreely", "..."])
    assert scan_licenses(docs_df, catalogue_df) == {
        0: (["A", "B"], ["A", "B"]),
        1: ([], []),
    }


def test_allows_bullets_and_holder_names_but_not_missing_clauses(spark):
    bsd = next(text for name, text in get_known_licenses() if name == "BSD-3-Clause")
    grant, first, second, third, disclaimer = bsd.split("\n\n")
    bulleted = [f"  * {clause[3:]}" for clause in (first, second, third)]
    # The copyright holder is fictional.
    header = "BSD 3-Clause License\n\nCopyright (c) 2020, Example Ltd\nAll rights reserved.\n"
    bsd_with_holders = bsd.replace("the copyright holder", "Example Ltd")
    bsd_with_holders = bsd_with_holders.replace("THE COPYRIGHT HOLDERS", "ADA")
    texts = [
        "\n".join(
            [header, grant, *bulleted, disclaimer.replace("HOLDER OR", "OWNER OR")]
        ),
        "\n".join([grant, first, second, disclaimer]),
        "\n".join([grant, first, disclaimer]),
        f"{header}Copyright 2021 Ada\n{bsd_with_holders}",
    ]
    full_matches = {
        doc_id: license_ids
        for doc_id, (_, license_ids) in scan_licenses(documents(spark, texts)).items()
    }
    assert full_matches == {
        0: ["BSD-3-Clause"],
        1: ["BSD-2-Clause"],
        2: [],
        3: ["BSD-3-Clause"],
    }


def test_reads_catalogue_with_long_texts_from_directory(spark, tmp_path):
    # Both licenses are fictional.
    long_text = "\n\n".join(generate_text(seed, 100) for seed in range(60))
    for filename, text in {
        "Long-1.0+.txt": long_text,
        "My own.txt": "Keep it.",
        "x.md": "No",
    }.items():
        (tmp_path / filename).write_text(text)
    docs_df = documents(
        spark,
        [
            long_text.replace("\n\n", " ").upper(),
            "keep it",
            "No",
            f"{long_text} or not",
        ],
    )
    assert scan_licenses(docs_df, licenses.read_catalogue(spark, str(tmp_path))) == {
        0: (["Long-1.0+"], ["Long-1.0+"]),
        1: (["My own"], ["My own"]),
        2: ([], []),
        3: ([], []),
    }


def test_license_detection_handles_edge_cases(spark):
    assert scan_licenses(make_docs_df(spark, [])) == {}
    notice = "Released under the MIT License."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, notice),
        (50, notice),
        (50, "x"),
        (None, f"x\n{notice}"),
    ]
    conflicting_df = make_docs_df(spark, rows).withColumns(
        {"digest": lit(1), "licenses": lit(2)}
    )
    no_matches = dict.fromkeys(range(len(EDGE_CASE_TEXTS)), ([], []))
    assert scan_licenses(conflicting_df) == {
        **no_matches,
        50: (["MIT"], ["MIT"]),
        None: (["MIT"], []),
    }


def test_license_job_matches_exact_line_search(spark, small_dir, small_texts):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    result = collect_by_id(jobs.document_licenses(spark, small_dir))
    assert {doc_id: row.licenses for doc_id, row in result.items()} == {
        doc_id: [name for notice, name in notices.items() if notice in text.split("\n")]
        for doc_id, text in small_texts.items()
    }
    assert any(row.licenses for row in result.values())
