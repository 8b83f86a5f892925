"""Detect license statements in documents with an ordered list of hand-written regex rules."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodscope.llm.arrays import lengths_to_offsets
from hoodscope.llm.batches import RecordBatches, ColumnBatches, iter_text_slices
from hoodscope.llm.corpus import Corpus
from hoodscope.llm.words import ALPHANUMERIC, Words

# Priority of each rule kind, as a confidence percentage. A denial has no label and only suppresses other matches.
PRIORITIES = {
    "denial": 100,
    "tag": 95,
    "text": 90,
    "link": 85,
    "version": 80,
    "name": 60,
    "base": 50,
    "hint": 30,
}

_DETECTION_SCHEMA = "struct<label: string, kind: string, start: int, stop: int, priority: int, suppressed: boolean>"
_SEPARATORS_TO_SPACES = bytes(
    byte if is_word_byte else ord(" ") for byte, is_word_byte in enumerate(ALPHANUMERIC)
)


class Rule(NamedTuple):
    """A regex ``pattern`` over lowercase, single-space-separated words, run only on texts with one of ``keywords``."""

    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str


def parse_rules(text: str) -> list[Rule]:
    """Parse rules in the format described in the header of ``license_rules.txt``."""
    macros, rules = {}, []
    for line in text.splitlines():
        if line.startswith("<"):
            name, _, pattern = line.partition(" = ")
            macros[name] = pattern
        elif line.strip() and not line.startswith("#"):
            label, kind, keywords, pattern = line.split(maxsplit=3)
            if kind not in PRIORITIES:
                raise ValueError(f"Unknown kind of rule in: {line}")
            expanded = re.sub(r"<\w+>", lambda match: macros[match[0]], pattern)
            rules.append(Rule(label, kind, tuple(keywords.split(",")), expanded))
    return rules


def default_rules() -> list[Rule]:
    return parse_rules(
        files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
    )


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] | None = None, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``detections``, the sorted detected ``licenses`` and a ``score`` to each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased, so comment markers
    and line breaks inside a notice are ignored. A detection has its rule's label, kind and priority and spans the word
    range [``start``, ``stop``). It is ``suppressed`` if it overlaps an unsuppressed detection of higher priority or is
    contained in one of equal priority; ties on identical spans go to the earlier rule. ``licenses`` holds the labels
    of the unsuppressed detections, excluding denials, and ``score`` is their highest priority, scaled from 0 to 1.

    A null or empty text has no words, no detections and a score of 0. Each row, including duplicates, is scanned
    independently and without truncation. No shuffle is needed, empty input gives empty output, and other columns pass
    through unless an output column has the same name.
    """
    scan = partial(
        _scan_licenses, rules=default_rules() if rules is None else list(rules)
    )
    scanned = Corpus(docs, text_column=text_column).annotate(
        scan, f"n_words long, detections array<{_DETECTION_SCHEMA}>"
    )
    accepted = F.filter(
        "detections",
        lambda detection: ~detection["suppressed"] & (detection["kind"] != "denial"),
    )
    score = F.zeroifnull(F.array_max(accepted["priority"])) / 100
    return scanned.withColumns(
        {"licenses": F.sort_array(F.array_distinct(accepted["label"])), "score": score}
    )


def _scan_licenses(batches: RecordBatches, rules: Sequence[Rule]) -> ColumnBatches:
    # The leading space gives the regex engine a literal prefix to search for.
    patterns = [re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules]
    rules_by_keyword = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            rules_by_keyword[keyword].append(rule_id)
    keywords = pd.Index(Words.of(pa.array(list(rules_by_keyword), pa.string())).hashes)
    keyword_rule_ids = list(rules_by_keyword.values())

    for batch in iter_text_slices(batches):
        words = Words.of(batch["text"], ALPHANUMERIC, lower=True)
        indices = keywords.get_indexer(words.hashes)
        candidate_rules = defaultdict(set)
        for doc_idx, keyword in set(
            zip(words.owners[indices >= 0].tolist(), indices[indices >= 0].tolist())
        ):
            candidate_rules[doc_idx].update(keyword_rule_ids[keyword])
        detections = [[] for _ in range(batch.num_rows)]
        for doc_idx, rule_ids in candidate_rules.items():
            matches = _find_matches(
                words,
                doc_idx,
                [(rules[rule_id], patterns[rule_id]) for rule_id in sorted(rule_ids)],
            )
            detections[doc_idx] = _resolve_matches(matches, words.counts[doc_idx])
        yield {"n_words": words.counts, "detections": detections}


def _find_matches(
    words: Words, doc_idx: int, rules: Iterable[tuple[Rule, re.Pattern]]
) -> list[dict]:
    doc_slice = slice(words.bounds[doc_idx], words.bounds[doc_idx + 1])
    content = words.data[words.text_starts[doc_idx] : words.text_starts[doc_idx + 1]]
    normalized = b" ".join(
        [b"", *content.translate(_SEPARATORS_TO_SPACES).split(), b""]
    )
    space_offsets = lengths_to_offsets(
        words.ends[doc_slice] - words.starts[doc_slice] + 1
    )
    return [
        {"label": rule.label, "kind": rule.kind, "priority": PRIORITIES[rule.kind]}
        | dict(
            zip(("start", "stop"), space_offsets.searchsorted(match.span()).tolist())
        )
        for rule, pattern in rules
        for match in pattern.finditer(normalized)
    ]


def _resolve_matches(matches: list[dict], n_words: int) -> list[dict]:
    """Flag suppressed matches in descending order of priority and length, then return all matches in text order."""
    priority_at = np.zeros(n_words, np.int64)
    max_stop_at = np.zeros(n_words, np.int64)
    for match in sorted(
        matches, key=lambda match: (-match["priority"], match["start"] - match["stop"])
    ):
        span = slice(match["start"], match["stop"])
        is_contained = max_stop_at[match["start"]] >= match["stop"]
        match["suppressed"] = bool(
            is_contained or priority_at[span].max() > match["priority"]
        )
        if not match["suppressed"]:
            priority_at[span] = match["priority"]
            max_stop_at[span] = np.maximum(max_stop_at[span], match["stop"])
    return sorted(matches, key=lambda match: (match["start"], -match["stop"]))
