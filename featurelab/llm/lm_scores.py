"""Language-model scores of texts, by a causal self-attention model on subword ids.

The vocabulary's most frequent ids are classes of their own and the others share
classes by frequency.  One attention layer predicts the next id's class from the
classes before it; an id's share of its class comes from its count.  On top of
that stand the pairs and triples of ids that the training texts repeat: each
takes its discounted share of what follows its beginning, and the attention
model shares out the rest.  An id that can end a word does so with a chance
counted for that id.  A word's probability is that of its ids and its end,
mixed with its frequency.  The end of a text is an id of its own.

Training averages the steps that each partition takes on its own windows, so it
uses every window of the training texts once, wherever it lies.  A text is scored in overlapping
windows: each scores its second half, with the first half as context, so every
id is scored once.

Texts are scored in parts of a few megabytes.  Each part gets the counts of its own
words, ids, pairs and triples by a join, so all that was counted is used, and no
task holds more than its part needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.packing import WordTokens, word_tokens
from featurelab.llm.storage import stored
from featurelab.llm.words import slices

OWN_CLASSES, SHARED_CLASSES = 448, 64
#: The class that stands before a text's beginning.
START = OWN_CLASSES + SHARED_CLASSES
WIDTH, HALF = 48, 32
#: The share of a word's probability that comes from its ids rather than its frequency.
SPELLED = 0.6
ROUNDS = 4
RATE = 0.004
BATCH = 16
#: Windows scored at once; what is worked out for them fits a core's cache.
TOGETHER = 16
#: What each repeated pair and triple of ids leaves of its count to shorter runs.
DISCOUNT = 0.75
#: Bytes of text that get their counts together.
PART_BYTES = 4 << 20
#: Bits of an id in the key of a run of ids.
ID_BITS = 20


class Classes(NamedTuple):
    """Each id's class, and the logarithms of its share of that class and of each class's share of all."""

    of: np.ndarray
    log_share: np.ndarray
    log_size: np.ndarray


def make_classes(counts: np.ndarray) -> Classes:
    """Classes from the count of each id; an id that never occurs counts as one."""
    weights = counts + 1.0
    order = np.argsort(-weights, kind="stable")
    of = np.empty(counts.size, np.int64)
    of[order[:OWN_CLASSES]] = np.arange(min(OWN_CLASSES, counts.size))
    rest = order[OWN_CLASSES:]
    # Classes of about equal weight among the rarer ids.
    share = np.cumsum(weights[rest]) / max(weights[rest].sum(), 1.0)
    of[rest] = OWN_CLASSES + np.minimum((share * SHARED_CLASSES).astype(np.int64), SHARED_CLASSES - 1)
    size = np.bincount(of, weights=weights, minlength=START)
    return Classes(of, np.log(weights / size[of]), np.log(np.maximum(size, 1e-9) / weights.sum()))


SHAPES = {
    "embed": (START + 1, WIDTH),
    "place": (2 * HALF, WIDTH),
    "query": (WIDTH, WIDTH),
    "key": (WIDTH, WIDTH),
    "value": (WIDTH, WIDTH),
    "mix": (2 * WIDTH, WIDTH),
    "out": (WIDTH, START),
}
#: The places that each of a window's scored places sees: itself and those before it.
SEEN = np.tri(2 * HALF, dtype=np.float32)[HALF:]
#: Exponents up to this one stay finite in single precision, summed over a window.
LARGEST = np.float32(80)


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the model's parameters by name."""
    parts, start = {}, 0
    for name, (rows, columns) in SHAPES.items():
        parts[name] = flat[start : start + rows * columns].reshape(rows, columns)
        start += rows * columns
    return parts


def first_parameters(seed: int = 3) -> np.ndarray:
    flat = np.random.default_rng(seed).normal(0, 0.12, sum(int(np.prod(s)) for s in SHAPES.values())).astype(np.float32)
    unpack(flat)["out"][:] = 0
    return flat


def follow_logs(classes: Classes, before: np.ndarray, after: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The logarithm of each class's share among those that follow a class, from counts of
    pairs of classes, evened out by the classes' own shares."""
    table = np.exp(classes.log_size)[None, :] * np.full((START + 1, 1), 20.0)
    np.add.at(table, (before, after), counts)
    return np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for a stack ``a`` and one matrix ``b``, as a single product."""
    return (a.reshape(-1, a.shape[-1]) @ b).reshape(*a.shape[:-1], -1)


def forward(p: dict[str, np.ndarray], follow: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """Log-probabilities of the next class at the places in the second half of each window of classes.

    Then come their exponentials before they are divided by their sums, these sums, and what the gradient needs.
    """
    x = p["embed"][before]
    x += p["place"]
    q = times(x[:, HALF:], p["query"] * np.float32(WIDTH**-0.5))
    k, v = np.split(times(x, np.hstack([p["key"], p["value"]])), 2, axis=2)
    weights = q @ k.transpose(0, 2, 1)
    np.exp(np.minimum(weights, LARGEST, out=weights), out=weights)
    weights *= SEEN
    weights /= (weights @ np.ones(2 * HALF, weights.dtype))[:, :, None]
    both = np.concatenate([x[:, HALF:], weights @ v], axis=2)
    hidden = np.tanh(times(both, p["mix"]))
    logits = times(hidden, p["out"])
    logits += follow[before[:, HALF:]]
    # What is hidden lies between -1 and 1 and ``follow`` below 0, so no logit is above such a sum.
    if np.abs(p["out"]).sum(axis=0).max() > LARGEST:
        np.minimum(logits, LARGEST, out=logits)
    chances = np.exp(logits)
    sums = chances @ np.ones(START, logits.dtype)
    logits -= np.log(sums)[:, :, None]
    return logits, chances, sums, hidden, both, weights, x, q, k, v


def sum_by_class(classes: np.ndarray, rows: np.ndarray, total: np.ndarray) -> None:
    """Adds each row to that of its class in ``total``."""
    order = np.argsort(classes.astype(np.int16), kind="stable")
    own = classes[order]
    first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    total[own[first]] += np.add.reduceat(rows[order], first, axis=0)


def gradient(flat: np.ndarray, follow: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The gradient of the mean loss over the second half of windows, without what lies past a text's end."""
    p, before, after = unpack(flat), windows[:, :-1], windows[:, HALF + 1 :, None]
    _, slope, sums, hidden, both, weights, x, q, k, v = forward(p, follow, before)
    grad = np.zeros_like(flat)
    g = unpack(grad)
    sum_outer = lambda a, b: a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])
    real, target = after != START, np.minimum(after, START - 1)
    share = real / flat.dtype.type(max(1, real.sum()))
    slope *= share / sums[:, :, None]
    np.put_along_axis(slope, target, np.take_along_axis(slope, target, 2) - share, 2)
    g["out"][:] = sum_outer(hidden, slope)
    back = times(slope, p["out"].T) * (1 - hidden**2)
    g["mix"][:] = sum_outer(both, back)
    back = times(back, p["mix"].T)
    scored, mixed = back[:, :, :WIDTH], back[:, :, WIDTH:]
    weight = mixed @ v.transpose(0, 2, 1)
    weight = weights * (weight - (weight * weights).sum(axis=2, keepdims=True))
    asked = weight @ k * np.float32(WIDTH**-0.5)
    seen = np.concatenate([weight.transpose(0, 2, 1) @ q, weights.transpose(0, 2, 1) @ mixed], axis=2)
    g["query"][:] = sum_outer(x[:, HALF:], asked)
    g["key"][:], g["value"][:] = np.split(sum_outer(x, seen), 2, axis=1)
    own = times(seen, np.hstack([p["key"], p["value"]]).T)
    own[:, HALF:] += scored + times(asked, p["query"].T)
    g["place"][:] = own.sum(axis=0)
    sum_by_class(before.ravel(), own.reshape(-1, WIDTH), g["embed"])
    return grad


def steps(flat: np.ndarray, follow: np.ndarray, windows: np.ndarray, rate: float) -> np.ndarray:
    """Parameters after one pass over the windows, by Adam."""
    flat, first, second = flat.copy(), np.zeros_like(flat), np.zeros_like(flat)
    for t, a in enumerate(range(0, len(windows), BATCH), 1):
        grad = gradient(flat, follow, windows[a : a + BATCH])
        first += np.float32(0.1) * (grad - first)
        second += np.float32(0.01) * (grad**2 - second)
        flat -= np.float32(rate) * (first / np.float32(1 - 0.9**t)) / (np.sqrt(second / np.float32(1 - 0.99**t)) + np.float32(1e-8))
    return flat


def encode_texts(tokens: WordTokens, texts: pa.Array, end_id: int) -> tuple[np.ndarray, ...]:
    """All texts' ids in a row with ``end_id`` before, between and after them, the places of these ends,
    where each word ends among the ids, the position of each text's first word (with the end), and the
    words' hashes."""
    ids, stops, first, hashes = tokens.encode_words(texts)
    bounds = stops[first]
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    return np.insert(ids.astype(np.int64), bounds, end_id), bounds + np.arange(bounds.size), stops[1:] + owner, first, hashes.view(np.int64)


def window_places(ends: np.ndarray) -> np.ndarray:
    """Where the ids of each window stand, -1 outside its text.

    A window scores what follows its second half; a text's windows score each of its ids and its end once.
    """
    n = -(-np.diff(ends) // HALF)
    text = np.repeat(np.arange(n.size), n)
    number = np.arange(text.size) - np.repeat(np.cumsum(n) - n, n)
    at = (ends[text] + HALF * (number - 1))[:, None] + np.arange(2 * HALF + 1)
    return np.where((at >= ends[text, None]) & (at <= ends[text + 1, None]), at, -1)


def run_keys(ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the single id, the pair and the triple that end at each id but the first; 0 for triples that begin before their text.

    A run's key without its last ``ID_BITS`` bits is that of the run without its last id.
    """
    single = 1 << ID_BITS | ids
    pairs = single[:-1] << ID_BITS | ids[1:]
    triples = np.append(np.int64(0), pairs[:-1] << ID_BITS | ids[2:])
    triples[ids[:-1] == end_id] = 0
    return single[1:], pairs, triples


def word_keys(hashes: np.ndarray) -> np.ndarray:
    """Keys of words, below those of all runs."""
    return hashes | np.iinfo(np.int64).min


def end_keys(ids: np.ndarray) -> np.ndarray:
    """Keys of ids as the last ones of words, between those of single ids and of pairs."""
    return 2 << ID_BITS | ids


def end_logs(ended: np.ndarray, counts: np.ndarray, can_end: np.ndarray) -> np.ndarray:
    """The logarithms of each id's chances that its word goes on and that it ends, from how often it ended one.

    Ids that are not made to end a word hardly ever do.
    """
    chance = np.where(can_end, (ended + 0.5) / (counts + 1.0), 1e-12)
    return np.log([1 - chance, chance])


class Counts(NamedTuple):
    """How often each of the sorted keys occurs and how many different ids follow it, with a zero at the end for all other keys."""

    keys: np.ndarray
    n: np.ndarray
    followers: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place, or the place of the zero."""
        order = np.argsort(keys)
        at = np.empty(keys.size, np.int64)
        at[order] = np.searchsorted(self.keys, keys[order])
        return np.where(np.append(self.keys, 0)[at] == keys, at, self.keys.size)


def make_counts(keys: np.ndarray, n: np.ndarray, followers: np.ndarray) -> Counts:
    order = np.argsort(keys)
    return Counts(keys[order], np.append(n[order], 0), np.append(followers[order], 0))


class Model(NamedTuple):
    classes: Classes
    follow: np.ndarray
    flat: np.ndarray
    ending: np.ndarray


def id_logs(model: Model, counts: Counts, ids: np.ndarray, ends: np.ndarray, end_id: int) -> np.ndarray:
    """The natural logarithm of the probability of each id but the first after those before it, for texts in a row."""
    p, seen, at = unpack(model.flat), np.append(model.classes.of[ids], START), window_places(ends)
    logs = model.classes.log_share[ids]
    for a in range(0, len(at), TOGETHER):
        windows, scored = seen[at[a : a + TOGETHER]], at[a : a + TOGETHER, HALF + 1 :]
        log_p = forward(p, model.follow, windows[:, :-1])[0]
        real = scored >= 0
        logs[scored[real]] += log_p[real, windows[:, HALF + 1 :][real]]
    single, pair, triple = (counts.find(keys) for keys in run_keys(ids, end_id))
    before_pair = np.append(counts.find(np.array([1 << ID_BITS | end_id])), single[:-1])
    before_triple = np.where(ids[:-1] == end_id, counts.keys.size, np.append(counts.keys.size, pair[:-1]))
    chance = np.exp(logs[1:])
    for run, before in ((pair, before_pair), (triple, before_triple)):
        n = counts.n[before]
        mixed = np.maximum(counts.n[run] - DISCOUNT, 0) + DISCOUNT * counts.followers[before] * chance
        chance = np.where(n > 0, mixed / np.maximum(n, 1), chance)
    return np.log(chance)


def _follow(pairs: DataFrame, classes: Classes) -> np.ndarray:
    """``follow_logs`` of all counted pairs of ids."""
    shared = pairs.sparkSession.sparkContext.broadcast(classes.of)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, total = shared.value, np.zeros(START * START, np.int64)
        for batch in batches:
            keys, n = (column.to_numpy() for column in batch.columns)
            last = (1 << ID_BITS) - 1
            np.add.at(total, of[keys >> ID_BITS & last] * START + of[keys & last], n)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    found = pairs.select("at", "n").mapInArrow(add_up, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    at = found["at"].to_numpy()
    return follow_logs(classes, at // START, at % START, found["n"].to_numpy())


def _train(texts: DataFrame, definition: Broadcast, end_id: int, classes: Classes, follow: np.ndarray) -> np.ndarray:
    """The attention model's parameters.

    In each round, every partition learns from where the last round ended, and
    the parameters become the mean of what they learned, by their numbers of windows.
    Each window has its turn in one of the rounds.
    """
    context = texts.sparkSession.sparkContext
    flat = first_parameters()
    for k in range(ROUNDS):
        start, rate = context.broadcast((flat, follow, classes.of)), RATE * 0.6**k

        def learn(batches: Iterator[pa.RecordBatch], start: Broadcast = start, rate: float = rate, k: int = k) -> Iterator[pa.RecordBatch]:
            tokens, (now, follow, classes), before, used = word_tokens(definition.value), start.value, 0, 0
            for batch in slices(batches, "text"):
                ids, ends, *_ = encode_texts(tokens, batch.column("text"), end_id)
                at = window_places(ends)
                own = at[(k - before) % ROUNDS :: ROUNDS]
                now = steps(now, follow, np.append(classes[ids], START)[own], rate)
                before, used = before + len(at), used + len(own)
            if used:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(now.size)), pa.array(now.astype(np.float64) * used), pa.array(np.full(now.size, used))], ["at", "total", "n"])

        mean = texts.mapInArrow(learn, "at long, total double, n long").groupBy("at").agg((F.sum("total") / F.sum("n")).alias("mean")).toArrow()
        if mean.num_rows:
            flat = np.empty_like(flat)
            flat[mean["at"].to_numpy()] = mean["mean"].to_numpy()
    return flat


def score_texts(docs: DataFrame, training: Column, definition_text: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each text.

    The model learns from the rows where ``training`` holds.  ``score`` is the
    decimal logarithm of a text's probability.  ``base_score`` is that of its
    words and one end, each alone, by add-one counts; ``n_known`` of these
    ``n_tokens`` occur in the training texts, which have ``train_tokens``.  A
    null text is an empty one.  Ids must be whole numbers and not null.
    """
    definition = docs.sparkSession.sparkContext.broadcast(definition_text)
    vocabulary = WordTokens(definition_text)
    end_id = vocabulary.tokenizer.get_vocab_size()
    texts = docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each part's texts, and its keys with their counts in the training texts."""
        tokens, part = word_tokens(definition.value), TaskContext.get().partitionId() << 32
        names = ["part", "at", "n", "text"]
        for part, batch in enumerate(slices(batches, "text", PART_BYTES), part):
            ids, ends, word_ends, starts, hashes = encode_texts(tokens, batch.column("text"), end_id)
            learned = batch.column("training").to_numpy(zero_copy_only=False)
            by_id = np.repeat(learned, np.diff(ends))
            by_word = np.repeat(learned, np.diff(starts))
            for keys, own in ((word_keys(hashes), by_word), (end_keys(ids[word_ends]), by_word), *((keys, by_id) for keys in run_keys(ids, end_id))):
                keys, at = np.unique(keys, return_inverse=True)
                n = np.bincount(at, weights=own, minlength=keys.size).astype(np.int64)
                keys, n = keys[keys != 0], n[keys != 0]
                for a in range(0, keys.size, 100_000):
                    some = keys[a : a + 100_000]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(some.size, part)), pa.array(some), pa.array(n[a : a + 100_000]), pa.nulls(some.size, pa.string())], names)
            rows = batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(np.full(rows, part)), batch.column("doc").cast(pa.int64()), pa.nulls(rows, pa.int64()), batch.column("text")], names)

    found = stored(texts.mapInArrow(count, "part long, at long, n long, text string"), "parts")
    needed = found.where("text is null")
    counts = stored(needed.where("n > 0").groupBy("at").agg(F.sum("n").alias("n")), "counts")
    by_id, ended = np.zeros((2, end_id + 1), np.int64)
    for row in counts.where(F.col("at").between(1 << ID_BITS, (3 << ID_BITS) - 1)).collect():
        (by_id if row["at"] < 2 << ID_BITS else ended)[row["at"] & (1 << ID_BITS) - 1] = row["n"]
    ends = int(by_id[end_id])
    total = counts.where("at < 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    n, v = total.n + ends, total.v + (ends > 0)

    classes = make_classes(by_id)
    follow = _follow(counts.where(F.col("at").between(1 << 2 * ID_BITS, (2 << 2 * ID_BITS) - 1)), classes)
    flat = _train(texts.where("training").select("text"), definition, end_id, classes, follow)
    shared = docs.sparkSession.sparkContext.broadcast(Model(classes, follow, flat, end_logs(ended, by_id, vocabulary.ends[: end_id + 1])))

    def score(own: pa.Table, counted: pa.Table) -> pa.Table:
        tokens, model, scored = word_tokens(definition.value), shared.value, []
        counts = make_counts(*(counted[name].to_numpy() for name in ("at", "n", "followers")))
        for batch in slices(own.to_batches(), "text"):
            ids, text_ends, word_ends, starts, hashes = encode_texts(tokens, batch.column("text"), end_id)
            # Words and ends in the order of the texts, each with the ids up to its own end.
            known, stops = np.insert(counts.n[counts.find(word_keys(hashes))], starts[1:], ends), np.insert(word_ends, starts[1:], text_ends[1:])
            logs = id_logs(model, counts, ids, text_ends, end_id)
            last = np.zeros(ids.size, np.int64)
            last[word_ends] = 1
            logs += np.where(ids == end_id, 0.0, model.ending[last, ids])[1:]
            spelled = np.diff(np.concatenate([[0.0], np.cumsum(logs)])[np.append(0, stops)])
            with np.errstate(divide="ignore"):
                mixed = np.logaddexp(np.log(known * ((1 - SPELLED) / max(1, n))), np.log(SPELLED) + spelled) / np.log(10)
            words = np.diff(starts) + 1
            owner = np.repeat(np.arange(batch.num_rows), words)
            sums = [np.bincount(owner, weights=x, minlength=batch.num_rows) for x in (known > 0, np.log10((known + 1.0) / (n + v + 1)), mixed)]
            columns = [words, sums[0].astype(np.int64), np.full(words.size, n), *sums[1:]]
            scored.append(pa.RecordBatch.from_arrays([batch.column("doc"), *map(pa.array, columns)], ["doc", "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.Table.from_batches(scored)

    # A run's followers are the counted runs that are longer by one id.
    longer = counts.where(F.col("at") >= 1 << 2 * ID_BITS).select(F.shiftright("at", ID_BITS).alias("at"), F.lit(0).alias("n"), F.lit(1).alias("followers"))
    known = counts.select("at", "n", F.lit(0).alias("followers")).unionByName(longer).groupBy("at").agg(F.sum("n").alias("n"), F.sum("followers").alias("followers"))
    counted = needed.select("part", "at").join(known, "at").groupBy("part")
    own = found.where("text is not null").select(F.col("part").alias("own_part"), F.col("at").alias("doc"), "text").groupBy("own_part")
    scored = own.cogroup(counted).applyInArrow(score, "doc long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return stored(scored, "scores").withColumnRenamed("doc", doc_id)
