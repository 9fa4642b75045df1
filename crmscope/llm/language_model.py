"""Scoring of texts by a hidden Markov language model.

The base is a unigram model with add-one counts over all training tokens. On top of it, hidden
states (they come to stand for languages and kinds of text) shift probabilities between word
classes. With q(w) the base probability of a word and Q(c) the sum of its class,

    P(w | state) = E(state, c) * q(w) / Q(c)

so the model is a proper distribution over words, and equals the base where states agree.

Training is Baum-Welch over whole texts: each pass, every partition counts expected transitions and
emissions of its texts, and the sums give the next parameters. Word classes are hashes, so the parameters
have a fixed size; the counts of single words are a table that grows with the corpus and reach
the texts through ``blocks``. Scoring runs the scaled forward recursion over each whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmscope.llm.blocks import bucket_count, pack, packed_blocks, questions, unpack
from crmscope.llm.words import find_words, text_slices, word_hashes
from crmscope.session import ensure_checkpoint_dir

STATE_BITS = 3
STATES = 1 << STATE_BITS
CLASS_BITS = 14
CLASSES = 1 << CLASS_BITS
WINDOW = 64
PASSES = 3
END = np.uint64(0x2545F4914F6CDD1D)


class Model(NamedTuple):
    """``start`` and ``moves``: state probabilities at a text's start, and from state to state.
    ``lift``: E / Q for each class (rows) and state."""

    start: np.ndarray
    moves: np.ndarray
    lift: np.ndarray


class Counts(NamedTuple):
    """Training totals: tokens, distinct words, and both per class."""

    tokens: int
    distinct: int
    class_tokens: np.ndarray
    class_distinct: np.ndarray


def _tokens(column: pa.Array, limit: int) -> Iterator[tuple]:
    """Runs of texts with the hashes of their tokens (words, then the end token) and text bounds."""
    for texts in text_slices(column, limit):
        words = find_words(texts)
        hashes = np.insert(word_hashes(texts, words, lower=True), words.bounds[1:], END)
        yield texts, hashes, words.bounds + np.arange(len(words.bounds))


def _classes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def _ask(buckets: int):
    """A block's distinct tokens and their counts in its training texts. A class stays in one bucket."""
    def run(rows: pa.RecordBatch) -> Iterator[tuple[int, dict]]:
        train = rows.column(1).to_numpy(zero_copy_only=False)
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for texts, hashes, bounds in _tokens(rows.column(2), 1 << 40):
            used = np.repeat(train, np.diff(bounds))
            words, place = np.unique(hashes, return_inverse=True)
            counts = np.bincount(place[used], minlength=len(words))
        bucket = _classes(words) % buckets
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            part = order[cuts[k]:cuts[k + 1]]
            yield int(k), {"word": words[part], "n": counts[part]}
    return run


def _count_bucket(rows: pa.Table) -> pa.Table:
    """Corpus counts of the bucket's words for each block, and its class totals as block -1."""
    asked = [unpack(x) for x in rows["data"]]
    words = np.concatenate([x.column(0).to_numpy() for x in asked])
    distinct, place = np.unique(words, return_inverse=True)
    total = np.bincount(place, np.concatenate([x.column(1).to_numpy() for x in asked])).astype(np.int64)
    answers, at = [], 0
    for part in asked:
        answers.append(pack({"word": part.column(0), "n": total[place[at:at + len(part)]]}))
        at += len(part)
    known = total > 0
    kinds, first = np.unique(_classes(distinct[known]), return_index=True)
    sums = {"class": kinds, "tokens": np.add.reduceat(total[known], first) if len(first) else kinds,
            "distinct": np.diff(np.append(first, known.sum()))}
    return pa.table({"block": pa.chunked_array([rows["block"].combine_chunks(), pa.array([-1], pa.int64())]).combine_chunks(),
                     "data": pa.array([*answers, pack(sums)], pa.binary())})


def _totals(answers: DataFrame) -> Counts:
    tokens, distinct = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for row in answers.where("block = -1").toLocalIterator():
        sums = unpack(pa.scalar(bytes(row.data), pa.binary()))
        tokens[sums.column(0).to_numpy()], distinct[sums.column(0).to_numpy()] = sums.column(1).to_numpy(), sums.column(2).to_numpy()
    return Counts(int(tokens.sum()), int(distinct.sum()), tokens, distinct)


def _first_guess(classes: np.ndarray, bounds: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """A state for each text: on which sides of a few random planes its word classes lie."""
    directions = np.random.RandomState(3).normal(size=(CLASSES, STATE_BITS))
    directions -= shares @ directions
    lean = np.add.reduceat(directions[classes], bounds[:-1], axis=0) > 0
    return lean @ (1 << np.arange(STATE_BITS))


def _across(lift: np.ndarray, moves: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Likelihood of each whole window (rows of ``classes``) from any state at its first token to any at its last.

    Windows come last in memory, so that each step is one long product. Returns (window, from, to).
    """
    windows = len(classes)
    part = np.ascontiguousarray(np.eye(STATES, dtype=np.float32)[:, :, None] * lift[:, classes[:, 0]][:, None, :])
    for t in range(1, classes.shape[1]):
        part = (moves.T @ part.reshape(STATES, -1)).reshape(STATES, STATES, windows)
        part *= lift[:, classes[:, t]][:, None, :]
        if t % 4 == 0:
            part /= part.sum(axis=(0, 1))
    return (part / part.sum(axis=(0, 1))).transpose(2, 1, 0)


def _carry(model: Model, classes: np.ndarray, begin: np.ndarray, pieces: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities with which each window of a text begins, and the likelihood of what follows it by state."""
    lift, moves = np.ascontiguousarray(model.lift.T, np.float32), model.moves.astype(np.float32)
    enter, leave = np.tile(model.start, (len(begin), 1)), np.ones((len(begin), STATES))
    final = np.cumsum(pieces) - 1
    whole = np.ones(len(begin), bool)
    whole[final] = False
    place = np.cumsum(whole) - 1
    across = _across(lift, moves, classes[begin[whole][:, None] + np.arange(WINDOW)])

    order = np.argsort(-pieces, kind="stable")
    first, final, pieces, ends = final[order] - pieces[order] + 1, final[order], pieces[order], ends[order]
    texts = [int(np.searchsorted(-pieces, -k, "left")) for k in range(1, int(pieces[0]))]
    for k, n in enumerate(texts, 1):
        w = first[:n] + k
        x = np.einsum("wi,wij->wj", enter[w - 1], across[place[w - 1]]) @ model.moves
        enter[w] = x / x.sum(axis=1, keepdims=True)
    # The last windows differ in length: only their likelihood by state is needed, which runs back from the text's end.
    if texts:
        n = texts[0]
        size, tail = ends[:n] - begin[final[:n]], np.ones((n, STATES))
        for t in range(int(size.max()) - 1, -1, -1):
            on = np.flatnonzero(size > t)
            x = (model.lift[classes[begin[final[on]] + t]] * tail[on]) @ model.moves.T
            tail[on] = x / x.max(axis=1, keepdims=True)
        leave[final[:n] - 1] = tail
    for k, n in enumerate(texts[1:], 1):
        w = final[:n] - k
        x = np.einsum("wij,wj->wi", across[place[w]], leave[w]) @ model.moves.T
        leave[w - 1] = x / x.max(axis=1, keepdims=True)
    return enter, leave


def _expected(model: Model, classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected state starts, moves and emissions of whole texts, by forward and backward passes.

    All windows of the texts advance side by side, from and to the states that ``_carry`` brings over from
    their neighbours, so the counts are those of one pass over each text from end to end.
    """
    pieces = -(-np.diff(bounds) // WINDOW)
    first = np.zeros(pieces.sum(), bool)
    first[np.cumsum(pieces) - pieces] = True
    begin = np.repeat(bounds[:-1], pieces) + (np.arange(len(first)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * WINDOW
    length = np.minimum(WINDOW, np.repeat(bounds[1:], pieces) - begin)
    enter, leave = _carry(model, classes, begin, pieces, bounds[1:])
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    steps = int(length[0])
    active = [int(np.searchsorted(-length, -t, "left")) for t in range(steps)]
    lift, moves = model.lift.astype(np.float32), model.moves.astype(np.float32)
    forward = [enter[order].astype(np.float32) * lift[classes[begin]]]
    forward[0] /= forward[0].sum(axis=1, keepdims=True)
    last = forward[0].copy()
    for t in range(1, steps):
        n = active[t]
        x = (forward[-1][:n] @ moves) * lift[classes[begin[:n] + t]]
        forward.append(x / x.sum(axis=1, keepdims=True))
        last[:n] = forward[-1]
    emissions, pairs = np.zeros((CLASSES, STATES)), np.zeros((STATES, STATES))

    def count_moves(reach, ahead):
        return moves * (reach.T @ (ahead / ((reach @ moves) * ahead).sum(axis=1, keepdims=True)))

    back = leave[order].astype(np.float32)
    posterior, place = [], []
    for t in range(steps - 1, -1, -1):
        n = active[t]
        x = forward[t] * back[:n]
        x /= x.sum(axis=1, keepdims=True)
        posterior.append(x)
        place.append(classes[begin[:n] + t])
        ahead = lift[place[-1]] * back[:n]
        if t:
            pairs += count_moves(forward[t - 1][:n], ahead)
            ahead = ahead @ moves.T
            back[:n] = ahead / ahead.max(axis=1, keepdims=True)
    # Moves from the last token of a window to the first of the text's next one.
    at = np.argsort(order)
    pairs += count_moves(last[at[np.flatnonzero(~first) - 1]], ahead[at[~first]])
    posterior_, place_ = np.concatenate(posterior), np.concatenate(place)
    for s in range(STATES):
        emissions[:, s] = np.bincount(place_, posterior_[:, s], CLASSES)
    return posterior[-1][at[first]].sum(axis=0), pairs, emissions


def _training_pass(model, shares):
    """Summed expected counts of a task's training texts, one row per class, then one per state."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, base = model.value, shares.value
        start, pairs, emissions = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))
        for batch in batches:
            for _, hashes, bounds in _tokens(batch.column(0), 1 << 20):
                classes = _classes(hashes)
                if known is None:
                    state = _first_guess(classes, bounds, base)
                    start += np.bincount(state, minlength=STATES)
                    emissions += np.bincount(classes * STATES + np.repeat(state, np.diff(bounds)), minlength=CLASSES * STATES).reshape(CLASSES, STATES)
                else:
                    for total, part in zip((start, pairs, emissions), _expected(known, classes, bounds)):
                        total += part
        table = np.vstack((emissions, pairs, start))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table)), pa.int32()), *(pa.array(x) for x in table.T)],
                                         ["row", *(f"s{i}" for i in range(STATES))])
    return run


def train_model(texts: DataFrame, totals: Counts, passes: int = PASSES) -> Model:
    """Baum-Welch over all rows of ``texts`` (one text column)."""
    context = texts.sparkSession.sparkContext
    unseen = 1 / (totals.tokens + totals.distinct + 1)
    mass = (totals.class_tokens + totals.class_distinct) * unseen
    shares = context.broadcast(mass / max(mass.sum(), 1e-300))
    model = None
    for _ in range(passes + 1):
        rows = texts.mapInArrow(_training_pass(context.broadcast(model), shares), "row int, " + ", ".join(f"s{i} double" for i in range(STATES)))
        table = np.zeros((CLASSES + STATES + 1, STATES))
        for r in rows.groupBy("row").agg(*[F.sum(f"s{i}") for i in range(STATES)]).toLocalIterator():
            table[r[0]] = r[1:]
        emissions, pairs, start = table[:CLASSES], table[CLASSES:-1], table[-1]
        if model is None:
            pairs = np.eye(STATES) * 100 + 1
        # A state's emissions lean on the base shares with the weight of 100 tokens.
        emissions = (emissions + 100 * shares.value[:, None]) / (emissions.sum(axis=0) + 100) * (1 - unseen)
        lift = np.divide(emissions, mass[:, None], out=np.ones_like(emissions), where=mass[:, None] > 0)
        model = Model((start + 1) / (start + 1).sum(), (pairs + 0.1) / (pairs + 0.1).sum(axis=1, keepdims=True), lift)
    return model


def forward_scores(model: Model, classes: np.ndarray, known: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 of each text's probability relative to the base model, by the scaled forward recursion."""
    lift = np.vstack((model.lift, np.ones(STATES)))
    classes = np.where(known, classes, CLASSES)
    order = np.argsort(-np.diff(bounds), kind="stable")
    begin, length = bounds[:-1][order], np.diff(bounds)[order]
    active = np.searchsorted(-length, -np.arange(int(length[0])), "left")
    state = np.tile(model.start, (len(begin), 1))
    logs = np.zeros(len(begin))
    for t, n in enumerate(active):
        ahead = (state[:n] @ model.moves if t else state[:n]) * lift[classes[begin[:n] + t]]
        scale = ahead.sum(axis=1)
        state[:n] = ahead / scale[:, None]
        logs[:n] += np.log10(scale)
    out = np.empty(len(begin))
    out[order] = logs
    return out


def _score(model, total: int, distinct: int, names: list[str]):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        known = [unpack(x) for x in answers["data"]]
        out = []
        for data in blocks["data"]:
            rows = unpack(data)
            words = np.concatenate([x.column(0).to_numpy() for x in known])
            counts = np.concatenate([x.column(1).to_numpy() for x in known])[np.argsort(words)]
            words = np.sort(words)
            for texts, hashes, bounds in _tokens(rows.column(2), 1 << 40):
                place = np.searchsorted(words, hashes)
                if (words[np.minimum(place, len(words) - 1)] != hashes).any():
                    raise RuntimeError("the texts changed between two reads; write them to files first")
                n = counts[place]
                base = np.add.reduceat(np.log10(n + 1.0), bounds[:-1]) - np.diff(bounds) * np.log10(total + distinct + 1)
                out.append(pa.table([
                    rows.column(0), pa.array(~rows.column(1).to_numpy(zero_copy_only=False)), pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat((n > 0).astype(np.int64), bounds[:-1])), pa.array(np.full(len(rows), total)), pa.array(base),
                    pa.array(base + forward_scores(model.value, _classes(hashes), n > 0, bounds))], names=names))
        return pa.concat_tables(out)
    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from all rows but the ``held_out`` ones and score every row.

    Tokens are words with A-Z in lower case, then one end token. Returns the id column, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one unigram) and
    ``score`` (hidden Markov model), both log10 of the text's probability.

    A null or empty text is its end token. A null ``held_out`` is a training row. Repeated rows count
    each time. Without training rows both scores are those of unknown words. ``docs`` must come
    from files (see ``blocks``).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), (~F.coalesce(held_out, F.lit(False))).alias("train"), F.col(text_col).alias("text"))
    answers = questions(rows, _ask(bucket_count(docs))).groupBy("bucket").applyInArrow(_count_bucket, "block long, data binary").checkpoint()
    totals = _totals(answers)
    model = docs.sparkSession.sparkContext.broadcast(train_model(rows.where("train").select("text"), totals))
    names = [id_col, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    types = [docs.schema[id_col].dataType, T.BooleanType(), T.LongType(), T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType()]
    return packed_blocks(rows).groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInArrow(
        _score(model, totals.tokens, totals.distinct, names), T.StructType([T.StructField(n, t) for n, t in zip(names, types)]))
