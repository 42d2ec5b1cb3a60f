"""Detect licence notices and SPDX tags in documents, and classify the reuse they allow.

A single Aho-Corasick automaton matches all notice phrases and the ``SPDX-License-Identifier`` tag.
It runs on the words only, with A to Z lower-cased, so phrases match across line breaks, comment
markers and punctuation. The expression after a tag is parsed from the raw text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from pricetide.llm.arrays import to_utf8_bytes, make_text_udf
from pricetide.llm.licence_expressions import (
    PERMISSIVENESS,
    TERMS_BY_FAMILY,
    evaluate,
    to_postfix,
)
from pricetide.llm.words import ALPHANUMERIC, Words

# Notice phrases mapped to licence families. BASE_NOTICES has the four most common; NOTICES has all.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = BASE_NOTICES | {
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "open database license": "odbl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

_SPDX_TAG = "spdx license identifier"
_TAG_SEPARATOR = re.compile(rb"[ \t:=\"']*")

_NOTICE_MATCH_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "label": pa.string()}
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(_NOTICE_MATCH_TYPE),
        "expressions": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "terms": pa.string(),
        "score": pa.float64(),
    }
)


def scan_licences(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each document for licence notices and SPDX tags.

    Each output row has ``doc_id``, ``n_words``, all phrase matches in ``notices``, the tags'
    postfix ``expressions``, the sorted ``labels`` from both, ``terms`` and ``score``.

    ``terms`` holds the strictest terms among the document's tags, falling back to its notices if
    it has no tags. For notices, the longest match at each position is used, and any licence takes
    precedence over "all rights reserved". A malformed tag has a null expression and "unknown"
    terms. ``score`` rates the terms from 0 (nothing found) to 1 (public domain).

    A null or empty text has no words and no findings. Long texts are not truncated. Rows are
    processed independently, so ids may be null or duplicated.
    """
    labels = {**notices, _SPDX_TAG: None}
    words = Words([phrase.encode() for phrase in labels], ALPHANUMERIC, fold_case=True)
    if not words.counts.all():
        raise ValueError("every notice phrase needs a word")
    automaton = ahocorasick.Automaton()
    patterns = words.spaced().phrases(words.bounds[:-1], words.counts)
    for pattern, length, notice in zip(patterns, words.counts.tolist(), labels.items()):
        automaton.add_word(pattern.decode("latin-1"), (length, *notice))
    automaton.make_automaton()
    scan_udf = make_text_udf(
        lambda texts: _scan_texts(texts, automaton), from_arrow_type(_FINDINGS_TYPE)
    )
    return docs.select("doc_id", scan_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def _scan_texts(texts: pa.Array, automaton: ahocorasick.Automaton) -> pa.Array:
    words = Words(to_utf8_bytes(texts), ALPHANUMERIC, fold_case=True)
    normalized = words.spaced()
    offsets = normalized.gaps[words.bounds].tolist()
    findings = []
    for row, (text, start, end) in enumerate(zip(words.texts, offsets, offsets[1:])):
        notice_matches, expressions = [], []
        matches = automaton.iter(normalized.data[start : end + 1].decode("latin-1"))
        for last_byte, (length, phrase, label) in matches:
            end_word = np.searchsorted(normalized.gaps, start + last_byte)
            if label:
                notice_matches.append(
                    (end_word - length - words.bounds[row], length, phrase, label)
                )
            else:
                tag_end = words.ends[end_word - 1] - words.text_starts[row]
                expressions.append(
                    to_postfix(text, _TAG_SEPARATOR.match(text, tag_end).end())
                )
        findings.append(
            {
                "n_words": words.counts[row],
                **_classify_licences(sorted(notice_matches), expressions),
            }
        )
    return pa.array(findings, _FINDINGS_TYPE)


def _classify_licences(
    matches: list[tuple], expressions: list[list[str] | None]
) -> dict:
    evaluated = [
        evaluate(expr) if expr else ("unknown", {"unknown"}) for expr in expressions
    ]
    label_by_position = {position: label for position, _, _, label in matches}
    notice_terms = {
        TERMS_BY_FAMILY.get(label, "unknown") for label in label_by_position.values()
    }
    applicable = (
        {terms for terms, _ in evaluated}
        or notice_terms - {"reserved"}
        or notice_terms
        or {"none"}
    )
    terms = min(applicable, key=PERMISSIVENESS.get)
    return {
        "notices": [
            (position, phrase, label) for position, _, phrase, label in matches
        ],
        "expressions": [expr and " ".join(expr) for expr in expressions],
        "labels": sorted(
            {match[-1] for match in matches}.union(
                *(families for _, families in evaluated)
            )
        ),
        "terms": terms,
        "score": PERMISSIVENESS[terms],
    }
