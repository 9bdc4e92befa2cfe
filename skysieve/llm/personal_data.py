"""Detect and redact PII using pattern bootstrapping (Brin 1998; Agichtein and Gravano 2000).

The seeds are emails, IP addresses, card and phone numbers, and values labelled as passwords or
similar. Seeds and all uncommon tokens containing a digit or symbol are the instances in a bipartite
graph that links each instance to the lexical patterns it occurs in. Trust scores are propagated
iteratively: a pattern's confidence is derived from the trust of its instances, and a confident
pattern passes a decayed score to its other instances.
For example, "reach me at <email>" finds "reach me at <handle>", which in turn yields a pattern for
that handle's token shape.

There are too many uncommon plain words to store, so they are matched in a later pass. A word is
accepted if it fills the slot of a pattern that remains confident when all such words are counted
among its instances.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skysieve.llm.grouping import broadcast_if_small
from skysieve.llm.identifiers import (
    LEARNED_KIND,
    SEED_KINDS,
    Mention,
    Tokens,
    is_numeric_identifier,
    is_seed,
    is_word,
    find_mentions,
    extract_patterns,
    find_word_mentions,
    extract_context_patterns,
)
from skysieve.llm.texts import slice_batches
from skysieve.storage import ScratchSpace, checkpoint

_KINDS = (*SEED_KINDS, LEARNED_KIND)
# Instances and patterns are stored as hashes, so no raw PII is written to the scratch tables.
_SPAN_FIELDS = {
    "doc_id": pa.int64(),
    "variant": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
    "kind": pa.string(),
    "instance": pa.binary(),
}
_PATTERN_FIELDS = {"patterns": pa.list_(pa.binary())}
_MENTION_FIELDS = {
    **_SPAN_FIELDS,
    "is_seed": pa.bool_(),
    "is_word": pa.bool_(),
    **_PATTERN_FIELDS,
}
# Each lookup rehashes the common tokens, so batch this much text per lookup to amortise the cost.
_LOOKUP_BYTES = 2**20


@dataclass(frozen=True)
class BootstrapSettings:
    """Parameters for propagating trust from the seeds, which have a trust score of 1.

    A pattern's confidence is the total trust of its distinct instances, divided by the sum of their
    count and the smoothing term ``doubt``. A pattern is accepted if it reaches ``least_confidence``
    and has at least ``least_support`` trusted instances. An instance scores ``decay`` times the
    confidence of its best pattern.

    A token is common if it occurs in roughly ``common_texts`` (at most 64) or more distinct texts
    and is among the ``vocabulary_size`` most frequent. Common tokens are never candidates, even
    after a label. A token with at least 7 characters and 4 digits is never considered common.
    """

    iterations: int = 4
    least_confidence: float = 0.6
    least_support: int = 3
    doubt: float = 1.0
    decay: float = 0.9
    common_texts: int = 10
    vocabulary_size: int = 200_000


def find_personal_data(
    documents: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each PII match.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind in
    ``identifiers.SEED_KINDS`` order. Seeds of different kinds may overlap. Learned identifiers have
    the kind ``identifier`` and are reported wherever they occur.

    Null and empty texts have no spans, and long texts are not truncated. Null and duplicate ids do
    not affect the result, and duplicate texts do not increase confidence. Other columns pass
    through, except that an existing ``spans`` column is overwritten.
    """
    annotated = _with_spans(documents, settings)
    return annotated.select(
        col("row").withField("spans", col("spans")).alias("row")
    ).select("row.*")


def redact_personal_data(
    documents: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with ``[KIND]``, keeping all rows and columns.

    Overlapping spans merge into one placeholder with the first span's kind. Null texts stay null.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(_redact, texts.to_pylist(), spans.to_pylist()), pa.string())

    # Only send texts that have spans to the Python worker.
    text_to_redact = when(size("spans") > 0, make_valid_utf8("row.text"))
    redacted_text = coalesce(redact_udf(text_to_redact, "spans"), "row.text")
    annotated = _with_spans(documents, settings)
    return annotated.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _with_spans(documents: DataFrame, settings: BootstrapSettings) -> DataFrame:
    with ScratchSpace(documents.sparkSession) as scratch:
        mentions = _find_trusted_mentions(documents, settings, scratch)
        kind_rank = array_position(lit([*_KINDS]), col("kind"))
        sorted_spans = sort_array(
            collect_set(struct("start", kind_rank, "end", "kind"))
        )
        spans = transform(
            sorted_spans,
            lambda span: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )
        spans_by_text = mentions.groupBy("doc_id", "variant")
        spans_by_text = checkpoint(spans_by_text.agg(spans.alias("spans")))
    (estimated_bytes,) = spans_by_text.selectExpr(
        "coalesce(sum(64 + 64 * size(spans)), 0)"
    ).first()
    rows = documents.select(struct("*").alias("row"), *_text_key())
    rows = rows.join(
        broadcast_if_small(spans_by_text, estimated_bytes),
        ["doc_id", "variant"],
        "left",
    )
    return rows.select("row", coalesce("spans", array()).alias("spans"))


def _text_key() -> list[Column]:
    """Return the join key. Spans depend only on the text; the id avoids skew from duplicate texts."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(0))
    return [doc_id.alias("doc_id"), xxhash64("text").alias("variant")]


def _find_trusted_mentions(
    documents: DataFrame, settings: BootstrapSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``_SPAN_FIELDS`` of every mention of a seed or learned identifier."""
    texts = documents.where("text IS NOT NULL")
    texts = texts.select(*_text_key(), make_valid_utf8("text").alias("text"))
    common_tokens = _broadcast_common_tokens(texts, settings)

    def extract_mention_records(key, text, uncommon_tokens):
        for mention in find_mentions(text, uncommon_tokens):
            attributes = (
                _instance_key(text, mention),
                is_seed(text, mention),
                is_word(text, mention),
            )
            yield *key, *mention, *attributes, [
                *map(_digest, extract_patterns(text, mention))
            ]

    def extract_word_slots(_, text, uncommon_tokens):
        for mention in find_word_mentions(text, uncommon_tokens):
            yield _instance_key(text, mention), [
                *map(_digest, extract_context_patterns(text, mention))
            ]

    def extract_word_spans(key, text, uncommon_tokens):
        for mention in find_word_mentions(text, uncommon_tokens):
            yield *key, *mention, _instance_key(text, mention)

    mentions = scratch.table(
        _scan_texts(texts, common_tokens, extract_mention_records, _MENTION_FIELDS)
    )
    trusted_instances, confident_patterns = _propagate_trust(
        mentions, settings, scratch
    )
    words = mentions.where("is_word").select("instance")
    if not confident_patterns.isEmpty():
        slots = _scan_texts(
            texts,
            common_tokens,
            extract_word_slots,
            {"instance": pa.binary(), **_PATTERN_FIELDS},
        )
        words = words.union(
            _find_trusted_slot_fillers(
                slots, words, confident_patterns, settings, scratch
            )
        )
    words = scratch.table(words.distinct())
    spans = mentions.join(trusted_instances, "instance", "left_semi").select(
        *_SPAN_FIELDS
    )
    if words.isEmpty():
        return spans
    word_spans = _scan_texts(
        texts, common_tokens, extract_word_spans, _SPAN_FIELDS
    ).join(words, "instance", "left_semi")
    return spans.unionByName(word_spans)


def _digest(value: str) -> bytes:
    return xxhash.xxh3_128_digest(value.encode())


def _instance_key(text: str, mention: Mention) -> bytes:
    return _digest(text[mention.start : mention.end].lower())


def _scan_texts(
    texts: DataFrame, common_tokens: Broadcast, extract_records: Callable, fields: dict
) -> DataFrame:
    """Apply ``extract_records(key, text, uncommon_tokens)`` to each text and flatten the results."""
    schema = pa.schema(fields)

    def scan_partition(batches):
        for batch in slice_batches(batches, size=_LOOKUP_BYTES):
            *key_columns, text_column = batch.to_pydict().values()
            inputs = zip(
                zip(*key_columns),
                text_column,
                Tokens(batch["text"]).uncommon(common_tokens.value),
            )
            if records := [
                record for args in inputs for record in extract_records(*args)
            ]:
                yield pa.record_batch([*map(list, zip(*records))], schema=schema)

    return texts.mapInArrow(scan_partition, from_arrow_schema(schema))


def _broadcast_common_tokens(
    texts: DataFrame, settings: BootstrapSettings
) -> Broadcast:
    """Broadcast an array of the common tokens.

    Document frequency is estimated with a 64-bit bitmap per token. Each text sets one bit based on
    its hash, so duplicate texts count once.
    """

    def count_tokens(batches):
        for batch in slice_batches(batches):
            text_indices, encoded = Tokens(batch["text"]).vocabulary()
            token_ids = encoded.indices.to_numpy()
            bitmaps = np.zeros(len(encoded.dictionary), np.int64)
            text_masks = 1 << (batch["variant"].to_numpy() % 64)
            np.bitwise_or.at(bitmaps, token_ids, text_masks[text_indices])
            counts = {
                "token": encoded.dictionary,
                "bits": bitmaps,
                "n": np.bincount(token_ids),
            }
            yield pa.record_batch(counts)

    counts = texts.mapInArrow(count_tokens, "token string, bits long, n long").groupBy(
        "token"
    )
    counts = counts.agg(
        bit_count(bit_or("bits")).alias("n_texts"), F.sum("n").alias("n")
    )
    frequent = counts.where(col("n_texts") >= settings.common_texts).orderBy(
        desc("n"), "token"
    )
    tokens = frequent.limit(settings.vocabulary_size).toArrow()["token"].to_pylist()
    common_tokens = pa.array(
        [t for t in tokens if not is_numeric_identifier(t)], pa.large_string()
    )
    return texts.sparkSession.sparkContext.broadcast(common_tokens)


def _find_trusted_slot_fillers(
    slots: DataFrame,
    seeds: DataFrame,
    confident_patterns: DataFrame,
    settings: BootstrapSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return words matched by patterns that remain confident with those words counted as untrusted."""
    edges = slots.selectExpr("instance", "explode(patterns) AS pattern").join(
        confident_patterns, "pattern"
    )
    edges = scratch.table(edges.distinct().join(seeds, "instance", "left_anti"))
    confidence = F.max("total") / (F.max("n_instances") + count("*") + settings.doubt)
    pattern_scores = edges.groupBy("pattern").agg(confidence.alias("confidence"))
    retained_patterns = pattern_scores.where(
        col("confidence") >= settings.least_confidence
    )
    return edges.join(scratch.table(retained_patterns), "pattern", "left_semi").select(
        "instance"
    )


def _propagate_trust(
    mentions: DataFrame, settings: BootstrapSettings, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the ``trust`` of each seed or learned ``instance``, and the confident patterns.

    Both sides of each join are materialised, so Spark can broadcast one or split a skewed pattern.
    """
    edges = scratch.table(
        mentions.selectExpr("instance", "explode(patterns) AS pattern").distinct()
    )
    seeds = mentions.where("is_seed").selectExpr("instance", "1D AS trust")
    trusted_instances = seeds = scratch.table(seeds.distinct())
    confident_patterns = edges.limit(0)
    n_trusted = trusted_instances.count()
    for _ in range(settings.iterations):
        # Sum as decimals so that row order cannot affect whether a pattern meets the threshold.
        total_trust = F.sum(col("trust").cast("decimal(10, 9)")).cast("double")
        pattern_scores = edges.join(trusted_instances, "instance", "left").groupBy(
            "pattern"
        )
        pattern_scores = pattern_scores.agg(
            (total_trust / (count("*") + settings.doubt)).alias("confidence"),
            count("trust").alias("support"),
            total_trust.alias("total"),
            count("*").alias("n_instances"),
        )
        confident_patterns = scratch.table(
            pattern_scores.where(col("confidence") >= settings.least_confidence).where(
                col("support") >= settings.least_support
            )
        )
        inferred = edges.join(confident_patterns, "pattern").select(
            "instance", (col("confidence") * settings.decay).alias("trust")
        )
        instance_scores = (
            seeds.union(inferred).groupBy("instance").agg(F.max("trust").alias("trust"))
        )
        trusted_instances = scratch.table(instance_scores)
        if n_trusted == (n_trusted := trusted_instances.count()):
            break
    return trusted_instances, confident_patterns


def _redact(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
