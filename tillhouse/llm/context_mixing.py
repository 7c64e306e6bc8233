"""A language model based on logistic mixing of bit predictions, as in context-mixing compressors (Mahoney, 2005).

Each bit of a text is predicted from counts under five contexts: the previous one, two, three
and four bytes, and the current word prefix. A gate selects the weights that mix these predictions,
and an adaptive probability map (APM) refines the result.

An *event* is a byte together with its contexts. The training texts are aggregated into a Spark table
of events, from which both the counts and the weights are learned in parallel. The weights
are learned online and then frozen, so identical texts get identical scores.

Counts are exact because contexts are keyed by their raw bytes. Events are sharded by the preceding
three bytes, so each shard has the complete counts for its high-order contexts. The number of shards
scales with the number of events. Low-order counts are bounded by the alphabet size and are broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import (
    WINDOW_BYTES,
    to_list_array,
    byte_lengths,
    iter_byte_windows,
    trailing_bytes,
    iter_batch_slices,
    sigmoid,
)
from tillhouse.llm.columns import sanitize_utf8
from tillhouse.llm.steps import materialize_step
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

_ORDERS = (1, 2, 3, 4)
_PREDICTORS = len(_ORDERS) + 1
# A node is the bits of a byte seen so far, prefixed with a 1 bit (1 to 255).
_NODES = 256
_SHARD_ORDER = 3
_SHARD_EVENTS = 2**19
# Count thresholds at which a context moves up one confidence level.
_TRUST_STEPS = np.array([1, 4, 32, 256], np.float32)
_TRUST_LEVELS = len(_TRUST_STEPS) + 1
_GATES = _TRUST_LEVELS**2 * 8
_LOGIT_LIMIT = 12
_KNOTS = 2 * _LOGIT_LIMIT + 1
_PRIOR_COUNT = 0.3
_BYTES_PER_STEP = 2048
_LEARNING_RATE = 0.04
# A task flushes its partial counts once it has buffered this many distinct events.
_HELD_EVENTS = 2**21
_EVENTS_PER_BATCH = 2**16
# A learner trains on every event once, plus up to this many repeats spread across the frequent events.
_SHARED_VISITS = 2**19
# Costs are rounded to multiples of this so that their sums are order-independent.
_NAT_UNIT = 2.0**-24
_COMMON_EVENT_BYTES = 16

EventCounts = tuple[np.ndarray, np.ndarray]
"""Distinct events and their occurrence counts."""


@dataclass(frozen=True)
class MixingModel:
    """A trained model: event counts, mixer ``weights`` per predictor and gate, and APM ``corrections``.

    ``events`` is a scratch table of each ``event`` and its ``uses``; ``short`` aggregates it by low-order context.
    """

    events: DataFrame
    short: EventCounts
    weights: np.ndarray
    corrections: np.ndarray


def train(
    docs: DataFrame, *, learner_events: int = 2**19, seed: int = 0
) -> MixingModel:
    """Count the events in all texts, then fit the mixer weights and APM corrections on them.

    Distinct events are partitioned across online learners, about ``learner_events`` each, whose
    weights are averaged (Zinkevich et al., 2010). The model is independent of row order and
    partitioning. Null texts are treated as empty and duplicate rows are all counted. With empty
    input, every byte costs eight bits.
    """
    events = materialize_step(_count_events(docs.select(sanitize_utf8().alias("text"))))
    low_order_event = (
        col("event").bitwiseAND(-1 << 8 * (WINDOW_BYTES - _SHARD_ORDER)).alias("event")
    )
    low_order_counts = _to_event_counts(
        materialize_step(
            events.groupBy(low_order_event).agg(F.sum("uses").alias("uses"))
        ).toArrow()
    )
    return MixingModel(
        events,
        low_order_counts,
        *_train_averaged_mixer(events, low_order_counts, learner_events, seed)
    )


def with_scores(
    docs: DataFrame, model: MixingModel, *keep_cols: str, broadcast_bytes: int = 2**25
) -> DataFrame:
    """Add or replace ``score``, the log10 probability of the text, and its ``bits_per_byte``.

    Text is normalized by lowercasing A to Z, joining words with single spaces and appending an
    end-of-text byte. Null or empty text is scored as that byte alone. All rows are returned, with
    ``keep_cols`` if given and all columns otherwise. Costs of the most frequent events are broadcast,
    up to ``broadcast_bytes``. The rest are joined, so the limit never affects the result.
    """
    top_costs = (
        _compute_event_costs(
            _select_top_events(model.events, broadcast_bytes // _COMMON_EVENT_BYTES),
            model,
        )
        .toArrow()
        .sort_by("event")
    )
    top_costs_bc = docs.sparkSession.sparkContext.broadcast(
        (top_costs["event"].to_numpy(), top_costs["nats"].to_numpy())
    )

    def lookup_costs(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        top_events, top_nats = top_costs_bc.value
        # The most recent bytes vary most, so swapping them to the front gives a better hash distribution.
        codes, swapped = pd.factorize(events.byteswap(), size_hint=len(events) // 8)
        unique_events, inverse = np.unique(swapped.byteswap(), return_inverse=True)
        indices, found = _search_events(top_events, unique_events)
        nats = np.zeros(len(unique_events))
        nats[found] = top_nats[indices[found]]
        return nats[inverse][codes], ~found[inverse][codes]

    @arrow_udf("nats double, size long, rare array<long>")
    def score_top_events(texts: pa.Array) -> pa.Array:
        nats, (sizes, n_rare) = np.zeros(len(texts)), np.zeros(
            (2, len(texts)), np.int64
        )
        rare_events = [np.zeros(0, np.int64)]
        for row_slice in iter_batch_slices(texts):
            normalized = _normalize_texts(texts[row_slice])
            sizes[row_slice] = byte_lengths(normalized)
            for row_indices, windows in iter_byte_windows(normalized):
                events = _windows_to_events(windows).view(np.int64)
                costs, missing = lookup_costs(events)
                nats[row_slice] += np.bincount(row_indices, costs, len(normalized))
                n_rare[row_slice] += np.bincount(
                    row_indices[missing], minlength=len(normalized)
                )
                rare_events.append(events[missing])
        fields = [nats, sizes, to_list_array(np.concatenate(rare_events), n_rare)]
        return pa.StructArray.from_arrays(fields, ["nats", "size", "rare"])

    # The row ids are nondeterministic, so materialize them before using them as a join key.
    payload = struct(*(keep_cols or ["*"])).alias("own")
    row_id = monotonically_increasing_id().alias("row")
    partial_scores = materialize_step(
        docs.select(payload, score_top_events(sanitize_utf8()).alias("cost")).select(
            "own", "cost.*", row_id
        )
    )
    rare_occurrences = partial_scores.select("row", explode("rare").alias("event"))
    rare_costs = lookup_join(
        rare_occurrences,
        _compute_event_costs(rare_occurrences.select("event").distinct(), model),
        "event",
        "inner",
    )
    rare_totals = materialize_step(
        rare_costs.groupBy("row").agg(F.sum("nats").alias("rest"))
    )
    total_nats = col("nats") + coalesce("rest", lit(0.0))
    scored = col("own").withField("score", -total_nats / log(10))
    scored = scored.withField("bits_per_byte", total_nats / log(2) / col("size"))
    return (
        partial_scores.join(rare_totals, "row", "left")
        .select(scored.alias("own"))
        .select("own.*")
    )


def _select_top_events(events: DataFrame, capacity: int) -> DataFrame:
    """Select at most ``capacity`` of the most frequent events, taking only whole frequency buckets."""
    bucketed = events.withColumn("grade", floor(4 * log2("uses")))
    selected_buckets = []
    for bucket, size in sorted(
        bucketed.groupBy("grade").count().collect(), reverse=True
    ):
        capacity -= size
        if capacity >= 0:
            selected_buckets.append(bucket)
    return bucketed.where(col("grade").isin(selected_buckets)).select("event")


def _compute_event_costs(events: DataFrame, model: MixingModel) -> DataFrame:
    """Compute the cost (log loss) in ``nats`` of the given distinct events, including any unseen in training."""
    model_bc = events.sparkSession.sparkContext.broadcast(
        (model.short, model.weights, model.corrections)
    )

    def score_shard(train_shard: pa.Table, query_shard: pa.Table) -> pa.Table:
        low_order_counts, weights, corrections = model_bc.value
        query_events = query_shard["event"].to_numpy().view(np.uint64)
        nats = np.zeros(len(query_shard))
        counts, offsets = _count_bits(
            query_events, _to_event_counts(train_shard), low_order_counts
        )
        for batch in np.array_split(
            np.arange(len(query_events)), len(query_events) // _BYTES_PER_STEP + 1
        ):
            nodes, bits, count_indices = _expand_bit_decisions(
                query_events[batch], offsets[:, batch]
            )
            _, mixed_logits, apm_indices = _mix_predictions(
                weights,
                *_log_odds_and_confidence(counts.take(count_indices, axis=0)),
                nodes
            )
            error_logits = (mixed_logits + corrections.take(apm_indices)) * (
                1 - 2 * bits.astype(np.float32)
            )
            nats[batch] = np.log1p(np.exp(error_logits)).sum(axis=0, dtype=np.float64)
        return pa.table(
            {
                "event": query_shard["event"],
                "nats": np.rint(nats / _NAT_UNIT) * _NAT_UNIT,
            }
        )

    events = materialize_step(events)
    num_shards = (model.events.count() + events.count()) // _SHARD_EVENTS + 1
    cogrouped = _group_by_shard(model.events, num_shards).cogroup(
        _group_by_shard(events, num_shards)
    )
    costs = materialize_step(
        cogrouped.applyInArrow(score_shard, "event long, nats double")
    )
    model_bc.destroy()
    return costs


def _group_by_shard(events: DataFrame, num_shards: int) -> GroupedData:
    context = shiftrightunsigned(
        shiftleft("event", 8), 8 * (WINDOW_BYTES - _SHARD_ORDER)
    )
    return events.withColumn("shard", pmod(xxhash64(context), lit(num_shards))).groupBy(
        "shard"
    )


def _count_events(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each ``event`` as ``uses``, pre-aggregating in each task to avoid hot keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        events, uses = empty_counts
        for normalized in (
            _normalize_texts(batch["text"][row_slice])
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            for _, windows in iter_byte_windows(normalized):
                events, uses = _merge_event_counts(
                    events, uses, _windows_to_events(windows).view(np.int64)
                )
                if len(events) >= _HELD_EVENTS:
                    yield from pa.table({"event": events, "uses": uses}).to_batches(
                        _EVENTS_PER_BATCH
                    )
                    events, uses = empty_counts
        yield from pa.table({"event": events, "uses": uses}).to_batches(
            _EVENTS_PER_BATCH
        )

    return (
        texts.mapInArrow(count_partition, "event long, uses long")
        .groupBy("event")
        .agg(F.sum("uses").alias("uses"))
    )


def _merge_event_counts(
    events: np.ndarray, uses: np.ndarray, new_events: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``new_events`` into the sorted distinct ``events`` and their counts, ``uses``."""
    unique_events, new_counts = np.unique(new_events, return_counts=True)
    indices, found = _search_events(events, unique_events)
    uses[indices[found]] += new_counts[found]
    return np.insert(events, indices[~found], unique_events[~found]), np.insert(
        uses, indices[~found], new_counts[~found]
    )


def _search_events(
    events: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's insertion index in the sorted ``events``, and a mask of the queries found."""
    indices = events.searchsorted(queries)
    found = indices < len(events)
    found[found] = events[indices[found]] == queries[found]
    return indices, found


def _to_event_counts(table: pa.Table) -> EventCounts:
    return table["event"].to_numpy().view(np.uint64), table["uses"].to_numpy()


def _count_bits(
    events: np.ndarray, shard_counts: EventCounts, low_order_counts: EventCounts
) -> tuple[np.ndarray, np.ndarray]:
    """Return a table of 0/1 training counts and, per predictor and event, the offset of its eight rows."""
    counts, offsets = [], []
    for order in (*_ORDERS, None):
        train_events, uses = (
            low_order_counts if order and order < _SHARD_ORDER else shard_counts
        )
        keys, inverse = np.unique(_context_keys(events, order), return_inverse=True)
        offsets.append(sum(map(len, counts)) + 8 * inverse)
        counts.append(
            _count_bit_outcomes(keys, _context_keys(train_events, order), uses)
        )
    # Very short word prefixes span multiple shards, so use the equivalent low-order context instead.
    for order in range(_SHARD_ORDER - 1, 0, -1):
        is_word_start = trailing_bytes(events, order + 1).astype(np.uint8) == ord(" ")
        offsets[-1][is_word_start] = offsets[_ORDERS.index(order)][is_word_start]
    return np.concatenate(counts), np.stack(offsets)


def _context_keys(events: np.ndarray, order: int | None) -> np.ndarray:
    """Pack the previous ``order`` bytes (the space-padded word prefix if None) above each event's target byte."""
    context = trailing_bytes(events << np.uint64(8), order or WINDOW_BYTES - 1)
    if order is None:
        in_word = np.ones(len(events), bool)
        for prev_bytes in context.view(np.uint8).reshape(-1, WINDOW_BYTES).T[-2::-1]:
            in_word &= prev_bytes != ord(" ")
            prev_bytes[~in_word] = ord(" ")
    return context << np.uint64(8) | trailing_bytes(events, 1)


def _count_bit_outcomes(
    keys: np.ndarray, train_keys: np.ndarray, uses: np.ndarray
) -> np.ndarray:
    """For each bit of each key's target byte, sum ``uses`` by bit value over ``train_keys`` with the same prefix."""
    sort_order = train_keys.argsort()
    train_keys = train_keys[sort_order]
    prefix_sums = np.concatenate([[0], uses[sort_order].cumsum()])
    counts = np.empty((len(keys), 8, 2), np.float32)
    byte_mask = np.uint64(_NODES - 1)
    low = prefix_sums[train_keys.searchsorted(keys & ~byte_mask)]
    high = prefix_sums[train_keys.searchsorted(keys | byte_mask, "right")]
    for bit_index in range(8):
        bit_mask = np.uint64(128 >> bit_index)
        middle = prefix_sums[
            train_keys.searchsorted(keys & ~(bit_mask - np.uint64(1)) | bit_mask)
        ]
        counts[:, bit_index, 0], counts[:, bit_index, 1] = middle - low, high - middle
        low = np.where(keys & bit_mask, middle, low)
        high = np.where(keys & bit_mask, high, middle)
    return counts.reshape(-1, 2)


def _train_averaged_mixer(
    events: DataFrame, low_order_counts: EventCounts, learner_events: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Train one learner per shard and average their weights and corrections, weighted by training bytes."""
    num_learners = events.count() // learner_events + 1
    low_order_bc = events.sparkSession.sparkContext.broadcast(low_order_counts)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard_events, uses = _to_event_counts(shard.sort_by("event"))
        params = _learn_online(shard_events, uses, low_order_bc.value, seed)
        return pa.table(
            {
                "place": np.arange(len(params)),
                "value": params,
                "uses": np.full(len(params), uses.sum()),
            }
        )

    shard_params = _group_by_shard(events, num_learners).applyInArrow(
        fit_shard, "place long, value float, uses long"
    )
    # Sum as decimals so that the result is order-independent.
    weighted_mean = F.sum(col("value").cast("decimal(12,8)") * col("uses")).cast(
        "double"
    ) / F.sum("uses")
    mean_params = materialize_step(
        shard_params.groupBy("place").agg(weighted_mean.alias("value"))
    ).toArrow()
    low_order_bc.destroy()
    params = _initial_parameters()
    params[mean_params["place"].to_numpy()] = mean_params["value"].to_numpy()
    return _split_parameters(params)


def _learn_online(
    events: np.ndarray, uses: np.ndarray, low_order_counts: EventCounts, seed: int
) -> np.ndarray:
    """Run one shuffled epoch of mini-batch gradient updates, weighting each event by its ``uses``.

    Frequent events are split into several samples so that they do not dominate a batch. The occurrence
    being predicted is excluded from the counts (leave-one-out) to reflect their reliability on unseen text.
    """
    counts, offsets = _count_bits(events, (events, uses), low_order_counts)
    params = _initial_parameters()
    weights, corrections = _split_parameters(params)
    weight_sq_grads, apm_sq_grads = _split_parameters(np.ones(len(params)))
    repeats = np.ceil(uses / max(uses.sum() / _SHARED_VISITS, 1)).astype(np.int64)
    sample_weights = (uses / repeats).astype(np.float32)
    shuffled_indices = np.random.default_rng(seed).permutation(
        np.repeat(np.arange(len(events)), repeats)
    )
    for batch in np.array_split(
        shuffled_indices, len(shuffled_indices) // _BYTES_PER_STEP + 1
    ):
        nodes, bits, count_indices = _expand_bit_decisions(
            events[batch], offsets[:, batch]
        )
        outcomes = np.stack([1 - bits, bits], axis=-1).astype(np.float32)
        logits, confidence = _log_odds_and_confidence(
            counts.take(count_indices, axis=0) - outcomes
        )
        gates, mixed_logits, apm_indices = _mix_predictions(
            weights, logits, confidence, nodes
        )
        mixer_error = (
            (outcomes[..., 1] - sigmoid(mixed_logits)) * sample_weights[batch]
        ).ravel()
        gradients = np.stack(
            [
                np.bincount(gates.ravel(), mixer_error * x.ravel(), _GATES)
                for x in logits
            ]
        )
        _adagrad_step(weights, weight_sq_grads, gradients)
        apm_error = (
            outcomes[..., 1] - sigmoid(mixed_logits + corrections[apm_indices])
        ) * sample_weights[batch]
        _adagrad_step(
            corrections,
            apm_sq_grads,
            np.bincount(apm_indices.ravel(), apm_error.ravel(), len(corrections)),
        )
    return params


def _initial_parameters() -> np.ndarray:
    """Return a flat parameter vector of uniform mixer weights followed by zero APM corrections."""
    return np.repeat(
        np.float32([1 / _PREDICTORS, 0]), [_PREDICTORS * _GATES, _NODES * _KNOTS]
    )


def _split_parameters(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split a flat parameter vector into views of the mixer weights and APM corrections."""
    weights, corrections = np.split(values, [_PREDICTORS * _GATES])
    return weights.reshape(_PREDICTORS, _GATES), corrections


def _normalize_texts(texts: pa.Array) -> pa.Array:
    space, terminator, empty = (pa.scalar(text, texts.type) for text in (" ", "\n", ""))
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    return pc.binary_join_element_wise(pc.binary_join(words, space), terminator, empty)


def _windows_to_events(windows: np.ndarray) -> np.ndarray:
    """Zero the bytes that no context uses, in place, leaving far fewer distinct events to process."""
    history = windows.view(np.uint8).reshape(-1, WINDOW_BYTES)
    in_word = np.ones(len(windows), bool)
    for lag in range(1, WINDOW_BYTES):
        prev_bytes = history[:, WINDOW_BYTES - 1 - lag]
        if lag > max(_ORDERS):
            prev_bytes *= in_word
        in_word &= prev_bytes != ord(" ")
    return windows


def _expand_bit_decisions(
    events: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node (bit prefix), target bit and per-predictor count index for each bit of each event."""
    prefixed_bytes = (trailing_bytes(events, 1) | np.uint64(_NODES)).astype(np.int32)
    shifts = np.arange(7, -1, -1, dtype=np.int32)[:, None]
    nodes = prefixed_bytes >> (shifts + 1)
    bits = (prefixed_bytes >> shifts) & 1
    return nodes, bits, offsets[:, None, :] + np.arange(8)[:, None]


def _log_odds_and_confidence(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert pairs of 0/1 counts to the log odds of a 1 bit and a confidence level."""
    zeros = counts[..., 0].astype(np.float32)
    ones = counts[..., 1].astype(np.float32)
    logits = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)).clip(
        -_LOGIT_LIMIT, _LOGIT_LIMIT
    )
    return logits, sum(
        (zeros + ones >= threshold).view(np.uint8) for threshold in _TRUST_STEPS
    )


def _mix_predictions(
    weights: np.ndarray, logits: np.ndarray, confidence: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the gate indices, the mixed logits and their APM indices.

    The gate is determined by the bit position and the confidence levels of the two longest contexts.
    """
    gates = (confidence[-2] * _TRUST_LEVELS + confidence[-1]) * 8 + np.arange(8)[
        :, None
    ]
    mixed_logits = sum(w.take(gates) * x for w, x in zip(weights, logits)).clip(
        -_LOGIT_LIMIT, _LOGIT_LIMIT
    )
    return (
        gates,
        mixed_logits,
        nodes * _KNOTS + (mixed_logits + (_LOGIT_LIMIT + 0.5)).astype(np.int32),
    )


def _adagrad_step(
    values: np.ndarray, sum_sq_grads: np.ndarray, gradients: np.ndarray
) -> None:
    """Apply one AdaGrad ascent step in place; learning rates decay as squared gradients accumulate."""
    sum_sq_grads += gradients**2
    values += _LEARNING_RATE * gradients / np.sqrt(sum_sq_grads)
