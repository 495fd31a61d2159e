"""Detect licenses by streaming each text's words through a single suffix automaton built from all templates."""

from collections.abc import Iterable, Sequence
from importlib.resources import files
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    lit,
    size,
)
from pyspark.sql.pandas.types import from_arrow_type

from courtledger.llm.batches import map_slices, text_of
from courtledger.llm.corpus import read_table
from courtledger.llm.suffix_automaton import Match, SuffixAutomaton, chain_matches
from courtledger.llm.words import tokenize_ascii

MIN_MATCH = 3
MAX_GAP = 12
MIN_COVERAGE = 0.6

_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


class LicenseTemplate(NamedTuple):
    """A license phrase, which must match in full, or a license notice, which may match partially."""

    label: str
    text: str
    is_notice: bool = False


BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)
# Common one-line references to other licenses.
EXTRA_PHRASES = (
    LicenseTemplate("agpl-3", "GNU Affero General Public License, version 3"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("bsd-2-clause", "BSD 2-Clause"),
    LicenseTemplate("bsd-3-clause", "BSD 3-Clause"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl-2", "Mozilla Public License, version 2"),
)


def load_standard_templates() -> list[LicenseTemplate]:
    """Return the base phrases, then the extra phrases, then the ``license_notices/`` files labelled by file name."""
    notice_files = sorted(
        (files(__package__) / "license_notices").iterdir(), key=lambda file: file.name
    )
    return [
        *BASE_PHRASES,
        *EXTRA_PHRASES,
        *(
            LicenseTemplate(
                file.name.removesuffix(".txt"), file.read_text("utf-8"), is_notice=True
            )
            for file in notice_files
        ),
    ]


class LicenseScanner:
    """Matches license templates against texts word by word, ignoring ASCII case and ASCII punctuation.

    Matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` words. A notice is detected
    if a chain covers at least ``min_coverage`` of it.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_match: int = MIN_MATCH,
        max_gap: int = MAX_GAP,
        min_coverage: float = MIN_COVERAGE,
    ):
        words = tokenize_ascii(
            pa.array([template.text for template in templates], pa.string())
        )
        self._templates = templates
        self._vocabulary = words.vocabulary
        self._sizes = np.diff(words.bounds).tolist()
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._shortest = min([min_match, *self._sizes])
        if self._shortest < 1:
            raise ValueError("Every template and match needs at least one word")
        self._automaton = SuffixAutomaton(
            [words.codes[start:end].tolist() for start, end in pairwise(words.bounds)]
        )

    def scan(self, text: Column | str) -> Column:
        """Return a struct of the text's total ``n_words`` and its matched ``spans``, sorted by ``start``.

        Spans are half-open word ranges ``[start, end)``. Every occurrence of a phrase yields a span. Among
        overlapping notices, the one with the highest count of covered minus missing words is kept, and ties go to
        the earlier template. Null or empty text has no words and no spans.
        """
        return map_slices(
            self.scan_batch, text_of(text), from_arrow_type(_SCAN_RESULT_TYPE)
        )

    def scan_batch(self, texts: pa.Array) -> pa.Array:
        words = tokenize_ascii(texts)
        token_ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        positions = _find_run_positions(token_ids >= 0, self._shortest)
        results = []
        for (start, end), (lo, hi) in zip(
            pairwise(words.bounds), pairwise(positions.searchsorted(words.bounds))
        ):
            row_positions = positions[lo:hi]
            results.append(
                (
                    end - start,
                    self._spans(
                        zip(
                            (row_positions - start).tolist(),
                            token_ids[row_positions].tolist(),
                        )
                    ),
                )
            )
        return pa.array(results, _SCAN_RESULT_TYPE)

    def _spans(self, tokens: Iterable[tuple[int, int]]) -> list[tuple]:
        phrases, notices = [], []
        for template_id, matches in groupby(
            self._automaton.maximal_matches(tokens, self._shortest),
            lambda m: m.template,
        ):
            template_length = self._sizes[template_id]
            if self._templates[template_id].is_notice:
                chains = chain_matches(
                    (match for match in matches if match.covered >= self._min_match),
                    self._max_gap,
                )
                notices += [
                    chain
                    for chain in chains
                    if chain.covered >= self._min_coverage * template_length
                ]
            else:
                phrases += [
                    match for match in matches if match.covered == template_length
                ]
        return [
            (
                self._templates[template_id].label,
                template_id,
                start,
                end,
                covered / self._sizes[template_id],
            )
            for template_id, start, end, _, covered in sorted(
                phrases + self._best_apart(notices), key=lambda m: m.start
            )
        ]

    def _best_apart(self, notices: list[Match]) -> list[Match]:
        selected, occupied_positions = [], set()
        for notice in sorted(
            notices,
            key=lambda notice: self._sizes[notice.template] - 2 * notice.covered,
        ):
            if occupied_positions.isdisjoint(range(notice.start, notice.end)):
                selected.append(notice)
                occupied_positions.update(range(notice.start, notice.end))
        return selected


def _find_run_positions(mask: np.ndarray, min_length: int) -> np.ndarray:
    """Return the positions in runs of at least ``min_length`` true values. Shorter runs cannot hold a valid match."""
    positions = np.flatnonzero(mask)
    run_lengths = np.diff(
        np.flatnonzero(np.diff(positions, prepend=-2) > 1), append=len(positions)
    )
    return positions[np.repeat(run_lengths >= min_length, run_lengths)]


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses, base phrase positions and highest template coverage."""

    def format_labels(spans: Column) -> Column:
        return array_join(array_sort(array_distinct(spans["label"])), ",")

    scan_result = LicenseScanner(load_standard_templates()).scan("text")
    scanned_df = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", scan_result.alias("scan"))
        .select("doc_id", "scan.*")
    )
    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).alias("first_word"),
        array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )
