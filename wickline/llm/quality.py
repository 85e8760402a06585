"""Quality filtering: remove boilerplate lines shared by many of a host's documents and reject low-content documents."""

import string
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
)
from wickline.llm.frames import Lookup, SparseLookup, pack_docs, text_hash, unpack_docs
from wickline.llm.texts import Words, decode_texts, make_text_udf
from wickline.session import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
# Maximum number of the most frequent lines sent to every task. The rest are joined to their documents.
COMMON_LINES = 250_000

_SPACES = string.whitespace.encode()
_IGNORED_IN_LINES = _SPACES.replace(b"\n", b"") + string.punctuation.encode()
_DIGITS_AS_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)
# UTF-8 continuation bytes.
_CONTINUATIONS = bytes(range(0x80, 0xC0))

_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_removed_lines",
    "n_removed_words",
)
_LINES = pa.struct(
    {
        "n_words": pa.int64(),
        "lines": pa.list_(pa.struct({"line": pa.int64(), "words": pa.int64()})),
    }
)
_MEASURES = pa.struct(
    [*((name, pa.int64()) for name in _COUNTS), ("changed_text", pa.string())]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A line is boilerplate if it appears in more than a ``line_share`` fraction of a host's distinct texts, with that
    limit clamped between ``line_floor`` and ``line_ceiling`` texts. A document needs at least ``min_words`` words, of
    which at most ``max_repeat_percent`` may be in repeated n-grams and at most ``max_removed_percent`` in removed lines.
    """

    line_share: float = 0.005
    line_floor: int = 5
    line_ceiling: int = 10_000
    min_words: int = 50
    max_repeat_percent: int = 50
    max_removed_percent: int = 50

    def line_limit(self, host_text_count: Column) -> Column:
        """Return the maximum number of texts a line may appear in, given the host's distinct text count."""
        return F.greatest(
            F.lit(self.line_floor),
            F.least(F.lit(self.line_ceiling), self.line_share * host_text_count),
        )


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each document, remove its host's boilerplate lines and flag whether to keep it.

    Line comparison ignores case, whitespace and ASCII punctuation, and treats all digits as equal. Lines that are
    empty after normalization are always kept. Exact duplicates count as one document, so they do not turn each other's
    lines into boilerplate. Near-duplicates do, so if every document containing a line would lose too many words, the
    line is kept in the document with the smallest id. Documents with a null host are grouped as one host.

    Adds these columns:

    - Metrics of the original text: ``n_words`` (whitespace-separated), ``word_chars``, ``n_symbols``, ``n_dup_lines``
      (non-blank lines equal to an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once).
    - ``base_failed``: whether the document is too short or too repetitive.
    - ``clean_text``: the text without boilerplate, or null if the text is null. ``n_removed_lines`` and
      ``n_removed_words`` count what was removed.
    - ``kept``: true unless the document failed the base rules or lost too many of its words.
    """
    rows = pack_docs(
        docs, row=text_hash("doc_id", host), host=F.xxhash64(host), text=text_hash()
    )
    common, exceptions = _find_boilerplate_lines(rows, rules)
    metrics = make_text_udf(partial(_compute_text_metrics, common=common), _MEASURES)(
        "doc.text", "host", "lines"
    )
    metrics_df = exceptions.join(rows, "row", "left").select(
        "doc", metrics.alias("found")
    )
    counts = {name: F.col("found")[name] for name in _COUNTS}
    n_words = counts["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    exceeds_removal_limit = (
        100 * counts["n_removed_words"] > rules.max_removed_percent * n_words
    )
    clean_text = F.coalesce("found.changed_text", "doc.text")
    return unpack_docs(
        metrics_df,
        counts
        | {
            "base_failed": base_failed,
            "kept": ~(base_failed | exceeds_removal_limit),
            "clean_text": clean_text,
        },
    )


def filter_quality_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``apply_quality_rules``, with their original columns and cleaned ``text``."""
    rows = pack_docs(docs, doc_id=F.col("doc_id"), text=F.col("text"), host=F.col(host))
    passing_docs = apply_quality_rules(rows, "host", rules).filter("kept")
    return passing_docs.select(
        F.col("doc").withField("text", F.col("clean_text")).alias("doc")
    ).select("doc.*")


def _find_boilerplate_lines(
    rows: DataFrame, rules: QualityRules
) -> tuple[frozenset[int], Lookup]:
    """Return the hashes of the most common boilerplate lines and a lookup of per-``row`` exceptions.

    A row's exception ``lines`` are those to keep despite being in the set, or to remove despite not being in it.
    """
    line_stats = make_text_udf(_distinct_lines, _LINES)("doc.text", "host")
    hashed = materialize(
        rows.select("row", "host", "text", "doc.doc_id", line_stats.alias("own"))
    )
    lines = hashed.select(
        "row", "host", "text", "doc_id", "own.n_words", F.inline("own.lines")
    )
    host_counts = Lookup(
        hashed.groupBy("host").agg(F.count_distinct("text").alias("host_texts")),
        ["host"],
    )
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("text").alias("texts")
    )
    repeated_lines = materialize(line_counts.filter(F.col("texts") > rules.line_floor))
    above_limit = host_counts.join(repeated_lines, "line").filter(
        F.col("texts") > rules.line_limit(F.col("host_texts"))
    )
    frequent_lines = SparseLookup(
        above_limit.select("line", F.floor(8 * F.log2("texts")).alias("level")),
        ["line"],
    )

    occurrences = materialize(
        frequent_lines.join(lines.drop("host", "text"), "row").distinct()
    )
    removed_words = F.sum("words").over(Window.partitionBy("row"))
    flagged_occurrences = occurrences.withColumn(
        "is_depleted",
        100 * removed_words > rules.max_removed_percent * F.col("n_words"),
    )
    representative_row = F.min_by(
        "row", F.struct(F.isnull("doc_id"), "doc_id", "row")
    ).alias("row")
    exempt_lines = (
        flagged_occurrences.groupBy("line")
        .agg(representative_row, F.bool_and("is_depleted").alias("is_spared"))
        .filter("is_spared")
    )

    is_common = F.col("level") > _common_line_cutoff(frequent_lines.table)
    exceptions = occurrences.join(exempt_lines, ["line", "row"], "left").filter(
        is_common == F.isnotnull("is_spared")
    )
    exceptions_by_row = SparseLookup(
        exceptions.groupBy("row").agg(F.collect_set("line").alias("lines")),
        ["row"],
        F.size("lines"),
    )
    return (
        frozenset(
            line
            for (line,) in frequent_lines.table.filter(is_common)
            .select("line")
            .collect()
        ),
        exceptions_by_row,
    )


def _common_line_cutoff(frequent_lines: DataFrame) -> int:
    """Return the frequency level above which there are at most ``COMMON_LINES`` lines."""
    total_lines = 0
    for level, count in sorted(
        frequent_lines.groupBy("level").count().collect(), reverse=True
    ):
        if (total_lines := total_lines + count) > COMMON_LINES:
            return level
    return -1


def _line_hashes(text: str, host: int) -> list[int | None]:
    """Return a signed, host-seeded hash of each normalized line, or None if the line is empty after normalization."""
    lines = (
        text.lower().encode().translate(_DIGITS_AS_ZERO, _IGNORED_IN_LINES).split(b"\n")
    )
    seed = host + (1 << 63)
    return [
        xxhash.xxh3_64_intdigest(line, seed) - (1 << 63) if line else None
        for line in lines
    ]


def _distinct_lines(
    texts: pa.Array, hosts: pa.Array
) -> list[tuple[int, list[tuple[int, int]]]]:
    """Return each text's word count and its distinct line hashes, each with its word count over all occurrences."""
    results = []
    for text, host in zip(decode_texts(texts), hosts.to_pylist()):
        word_counts = Counter()
        for line, line_hash in zip(
            text.encode().split(b"\n"), _line_hashes(text, host)
        ):
            word_counts[line_hash] += len(line.split())
        results.append(
            (
                word_counts.total(),
                [entry for entry in word_counts.items() if entry[0] is not None],
            )
        )
    return results


def _compute_text_metrics(
    texts: pa.Array, hosts: pa.Array, exceptions: pa.Array, common: frozenset[int]
) -> list[tuple]:
    words = Words.between_spaces(texts)
    removals = map(
        partial(_remove_boilerplate_lines, common),
        decode_texts(texts),
        hosts.to_pylist(),
        exceptions.to_pylist(),
    )
    metrics = []
    for text, n_words, n_repeat_words, removal in zip(
        texts.to_pylist(), words.counts, _count_repeated_words(words), removals
    ):
        word_chars = len(text.translate(None, _SPACES + _CONTINUATIONS))
        n_symbols = len(text) - len(text.translate(None, SYMBOLS))
        lines = [line for line in text.split(b"\n") if line.strip()]
        metrics.append(
            (
                n_words,
                word_chars,
                n_symbols,
                len(lines) - len(set(lines)),
                n_repeat_words,
                *removal,
            )
        )
    return metrics


def _count_repeated_words(words: Words) -> np.ndarray:
    """For each text, count the words covered by an n-gram that occurs more than once in that text."""
    shingles, counts = words.shingles(REPEAT_WINDOW)
    keys = shingles + lengths_to_parent_indices(counts).astype(np.uint64)
    sort_order = np.argsort(keys)
    is_run_start = run_start_mask(keys[sort_order])
    repeat_starts = expand_ranges(lengths_to_offsets(words.counts)[:-1], counts)[
        sort_order[~(is_run_start & np.roll(is_run_start, -1))]
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return np.diff(lengths_to_offsets(is_repeated)[lengths_to_offsets(words.counts)])


def _remove_boilerplate_lines(
    common: frozenset[int], text: str, host: int, exceptions: Collection[int] | None
) -> tuple[int, int, str | None]:
    """Return the number of removed lines, the number of removed words, and the cleaned text (None if unchanged)."""
    kept_lines = []
    removed_lines = []
    exceptions = set(exceptions or ())
    for line, line_hash in zip(text.split("\n"), _line_hashes(text, host)):
        (
            removed_lines
            if (line_hash in common) != (line_hash in exceptions)
            else kept_lines
        ).append(line)
    return (
        len(removed_lines),
        len(" ".join(removed_lines).encode().split()),
        "\n".join(kept_lines) if removed_lines else None,
    )
