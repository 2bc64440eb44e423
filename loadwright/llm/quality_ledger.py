"""Quality rules for texts, kept as a ledger: every rule is evaluated once, its failure stored as one bit.

A policy is a named choice of rules. Because the ledger stores each rule's failure and the measurements behind it,
policies can be applied, versioned and compared without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm import textwords as tw
from loadwright.llm.tables import map_batches, without

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_echo_words")
SYMBOLS = b"#*$%&|<>"
WINDOW = 8

#: Rule name and the condition that fails a text; a rule's bit is its place in this list, so new rules go last.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 5 and 10 * n_dup_lines > 3 * n_lines",
    "shouting": "2 * n_upper > word_chars",
    "echoed_words": "10 * n_echo_words > 3 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}
BASE_RULES = ("too_few_words", "repeated_passages")
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "v1": (*BASE_RULES, "many_symbols", "shouting"),
    "v2": tuple(RULES),
}


def _measure(texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
    is_symbol = np.zeros(256, bool)
    is_symbol[np.frombuffer(SYMBOLS, np.uint8)] = True
    for start, stop in tw.row_ranges(texts):
        part = texts[start:stop]
        words = tw.Words(part)
        n, data, hashes = words.counts(), words.data, words.hashes()

        def count(mask: np.ndarray) -> np.ndarray:
            sums = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
            return sums[words.bounds[1:]] - sums[words.bounds[:-1]]

        begins = tw.window_starts(words.first, WINDOW)
        document = words.document()
        windows = tw.window_hashes(hashes, begins, WINDOW) ^ tw.mix(document[begins].astype(np.uint64))
        again = tw.covered(begins[tw.is_in(windows, tw.repeated(windows))], WINDOW, len(hashes))
        echo = np.zeros(len(hashes), bool)
        echo[1:] = (hashes[1:] == hashes[:-1]) & (document[1:] == document[:-1])
        lines, copies = [], []
        for text in part.to_pylist():
            filled = [line for line in text.split(b"\n") if line and not line.isspace()]
            lines.append(len(filled))
            copies.append(len(filled) - len(set(filled)))
        yield {
            "n_words": n,
            "word_chars": count(~tw.SPACE[data] & ((data & 0xC0) != 0x80)),
            "n_symbols": count(is_symbol[data]),
            "n_dup_lines": np.array(copies),
            "n_repeat_words": tw.per_text(words.first, again),
            "n_lines": np.array(lines),
            "n_upper": count((data >= 65) & (data <= 90)),
            "n_echo_words": tw.per_text(words.first, echo),
        }


def measure_texts(documents: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns and the measurements of each whole text, as longs.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters of ``#*$%&|<>``; ``n_lines``, lines
    with a word; ``n_dup_lines``, those equal to an earlier one; ``n_repeat_words``, words in 8-word windows found
    twice or more in the text; ``n_upper``, letters A-Z; ``n_echo_words``, words equal to the one before. A null
    text counts as an empty one: all zero. Every row gives a row; ``keep`` columns named like a measurement are
    replaced. No row needs another, so nothing is shuffled.
    """
    source = without(documents.select(*keep), *MEASURES)
    names = source.columns
    source = documents.select(*[F.col(c) for c in names], F.col(text).alias("__text"))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[:-1])

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        parts = list(_measure(tw.text_array(batch["__text"])))
        values = [pa.array(np.concatenate([p[m] for p in parts]), pa.int64()) for m in MEASURES]
        yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], *values], [*names, *MEASURES])

    return map_batches(source, run, fields + ", ".join(f"{m} bigint" for m in MEASURES))


def policy_bits(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the policy's rules."""
    places = list(rules)
    return sum(1 << places.index(name) for name in set(policy))


def write_ledger(measures: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Add ``failures``, a long with one bit for each rule that the text fails; a condition that is null fails."""
    bits = [F.when(F.coalesce(F.expr(f"({condition})"), F.lit(True)), F.lit(1 << i)).otherwise(0).cast("long") for i, condition in enumerate(rules.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return without(measures, "failures").withColumn("failures", total)


def passes(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_bits(policy, rules))) == 0


def ablation(ledger: DataFrame, policy: Sequence[str], rules: Mapping[str, str] = RULES) -> DataFrame:
    """Per rule of a policy: ``failed`` texts, and ``only_this``, those that the policy would keep without the rule.

    Texts are first counted by their failure bits, of which there are few, so each text is looked at once.
    """
    wanted = policy_bits(policy, rules)
    kinds = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(wanted)).alias("bits")).count()
    rule = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(policy_bits([n], rules)).cast("long").alias("bit")) for n in rules if n in policy]))
    counted = kinds.select("bits", "count", rule.alias("r")).select("bits", "count", "r.*")
    failed = F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0))
    alone = F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0))
    return counted.groupBy("rule").agg(failed.alias("failed"), alone.alias("only_this"))
