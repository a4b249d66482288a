"""Score texts with a small causal self-attention language model, beside a word-frequency baseline.

The model reads subword ids of a public tokenizer. One attention layer looks back
over a window of 128 subwords; its output decides every branch on the way to the
next subword in a binary code tree (frequent subwords have short ways), so the
probabilities of all subwords sum to one without a sum over the vocabulary.
Windows overlap by half: each scores its second half with the first half as
context, so every subword is scored once.

The model learns from every training text once. In each of a few rounds, learners
train side by side on their own texts from the same weights, which are then
averaged; early rounds are small, so that later ones start from a common model.

Words are counted over all training texts. Tasks that score texts hold the counts
of the most frequent words; the others are joined as narrow rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starshrink.llm.batches import Words, text_blocks
from starshrink.llm.staging import written
from starshrink.llm.tokens import token_encoder

#: Subwords that a window scores; it sees as many before them.
HALF = 64
WIDTH, WINDOWS_PER_STEP, RATE = 32, 48, 0.15
#: Where each round of training ends, as a share of the texts.
ROUNDS = (0.0, 0.05, 0.2, 0.5, 1.0)
#: About how much text one learner reads in a round.
LEARNER_BYTES = 8 << 20
#: Nodes of the code tree at which all subwords are compared at once.
FREQUENT_NODES = 256
#: Words whose counts every scoring task holds; those of the others are joined.
COMMON_WORDS = 1 << 17
_MIXES = ("query", "key", "value", "last", "before")
_AGE = np.arange(HALF)[:, None] + HALF - np.arange(2 * HALF)[None, :]
_SEEN = (_AGE >= 0).astype(np.float32)
#: Attention scores stay within this distance of zero, so their exponentials need no scaling.
_STEEPEST = 30.0


@dataclass
class CodeTree:
    """Each subword's way through a binary tree: nodes[first[i]:first[i + 1]], and the side (1 or -1) taken at each."""

    first: np.ndarray
    nodes: np.ndarray
    sides: np.ndarray


def code_tree(counts: np.ndarray) -> tuple[CodeTree, np.ndarray]:
    """The tree with the shortest ways for these frequencies (Huffman's), and the log odds of side 1 at each node."""
    size = len(counts)
    heap = [(n, k) for k, n in enumerate((counts + 0.05).tolist())]
    heapq.heapify(heap)
    parent, side, odds = np.zeros(2 * size - 1, np.int64), np.ones(2 * size - 1, np.float32), np.zeros(size - 1, np.float32)
    for node in range(size - 1):
        (rarer, a), (other, b) = heapq.heappop(heap), heapq.heappop(heap)
        parent[[a, b]], side[a], odds[node] = node, -1, np.log(other / rarer)
        heapq.heappush(heap, (rarer + other, size + node))
    place, subword, ways = np.arange(size), np.arange(size), []
    while len(place):
        ways.append((subword, parent[place], side[place]))
        place = size + parent[place]
        below = place < 2 * size - 2
        place, subword = place[below], subword[below]
    owner, nodes, sides = (np.concatenate(x) for x in zip(*ways))
    order = np.argsort(owner, kind="stable")
    first = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=size))))
    return CodeTree(first, nodes[order].astype(np.min_scalar_type(size)), sides[order]), odds


@dataclass
class AttentionModel:
    """Weights by name, in rows of ``WIDTH`` numbers, and for each row the sum of its squared gradients so far."""

    tree: CodeTree
    weights: dict[str, np.ndarray]
    squares: dict[str, np.ndarray]

    def copy(self) -> AttentionModel:
        return replace(self, weights={n: w.copy() for n, w in self.weights.items()}, squares={n: s.copy() for n, s in self.squares.items()})

    def tables(self) -> dict[str, np.ndarray]:
        """What every subword contributes as a query, a key and so on."""
        return {n: self.weights["embed"] @ self.weights[n] for n in _MIXES}


def untrained(counts: np.ndarray) -> AttentionModel:
    """A model that gives each subword its frequency, whatever comes before it."""
    rng, (tree, odds) = np.random.default_rng(11), code_tree(counts)
    weights = {"embed": rng.normal(0, 0.3, (len(counts) + 1, WIDTH)), "node": np.zeros((len(odds), WIDTH)),
               "near": -0.05 * np.arange(2 * HALF).reshape(-1, WIDTH), **{n: rng.normal(0, WIDTH**-0.5, (WIDTH, WIDTH)) for n in _MIXES}}
    weights["node"][:, -1] = odds
    return AttentionModel(tree, {n: w.astype(np.float32) for n, w in weights.items()}, {n: np.full(len(w), 1e-8, np.float32) for n, w in weights.items()})


class Windows:
    """Overlapping windows over texts' subword ids; -1 stands before each text."""

    def __init__(self, texts: list[np.ndarray]) -> None:
        gap = np.full(HALF + 1, -1, np.int32)
        self.line = np.concatenate([gap, *(part for ids in texts for part in (ids, gap))]).astype(np.int32)
        sizes = np.array([len(ids) for ids in texts], np.int64)
        rows = -(-sizes // HALF)
        #: For each window, its text and where it starts.
        self.text = np.repeat(np.arange(len(texts)), rows)
        nth = np.arange(len(self.text)) - np.repeat(np.cumsum(rows) - rows, rows)
        self.start = np.repeat(np.cumsum(sizes + HALF + 1) - sizes - HALF - 1, rows) + nth * HALF

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What these windows read, and the subwords to predict from their second halves (-1: none)."""
        found = self.line[self.start[which][:, None] + np.arange(2 * HALF + 1)]
        return found[:, :-1], found[:, HALF + 1:]


def _attend(near: np.ndarray, absent: np.ndarray, query: np.ndarray, key: np.ndarray, value: np.ndarray, direct: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention of each window's second half, later and absent subwords masked, what it finds, and the hidden values that follow."""
    seen = query @ key.transpose(0, 2, 1)
    seen += near.ravel()[np.maximum(_AGE, 0)]
    np.exp(np.clip(seen, -_STEEPEST, _STEEPEST, out=seen), out=seen)
    seen *= _SEEN
    if absent.any():
        seen *= ~absent[:, None, :]
    seen /= (seen @ np.ones(2 * HALF, np.float32))[..., None]
    found = seen @ value
    hidden = np.tanh(found + direct)
    hidden[..., -1] = 1  # what a node prefers whatever came before
    return seen, found, hidden


def _absent(inputs: np.ndarray) -> np.ndarray:
    return (inputs < 0) & (np.arange(2 * HALF) < HALF - 1)


@dataclass
class Branches:
    """Every branch on the way to each goal, in the goals' order."""

    #: Where each goal's branches start.
    start: np.ndarray
    goal: np.ndarray
    node: np.ndarray
    side: np.ndarray
    #: Above 0 where the goal's side is the likelier one.
    score: np.ndarray
    #: Branches at frequent nodes, and their places in a table of goals by frequent nodes.
    often: np.ndarray
    place: np.ndarray
    #: Branches at other nodes.
    seldom: np.ndarray


def _frequent(model: AttentionModel) -> int:
    """The first of the frequent nodes. A code tree's nodes are numbered by frequency, the root last."""
    return max(0, len(model.weights["node"]) - FREQUENT_NODES)


def _branches(model: AttentionModel, hidden: np.ndarray, goals: np.ndarray) -> Branches:
    """The branches to goals with these hidden values. Most are at few nodes, which one matrix product serves."""
    first, size = model.tree.first[goals], model.tree.first[goals + 1] - model.tree.first[goals]
    start = np.cumsum(size) - size
    at = np.arange(size.sum()) + np.repeat(first - start, size)
    node, side, goal = model.tree.nodes[at].astype(np.int64), model.tree.sides[at], np.repeat(np.arange(len(goals)), size)
    weights, low = model.weights["node"], _frequent(model)
    often, seldom = np.flatnonzero(node >= low), np.flatnonzero(node < low)
    place = goal[often] * (len(weights) - low) + node[often] - low
    score = np.empty(len(node), np.float32)
    score[often] = (hidden @ weights[low:].T).ravel().take(place)
    score[seldom] = np.einsum("ij,ij->i", hidden.take(goal[seldom], 0), weights.take(node[seldom], 0))
    return Branches(start, goal, node, side, np.clip(side * score, -60, 60), often, place, seldom)


def log10_probabilities(model: AttentionModel, tables: dict[str, np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each text's ids, the end included."""
    windows, total = Windows(texts), np.zeros(len(texts))
    for low in range(0, len(windows.start), WINDOWS_PER_STEP):
        inputs, targets = windows.take(np.arange(low, min(low + WINDOWS_PER_STEP, len(windows.start))))
        late = inputs[:, HALF:]
        direct = tables["last"].take(late, 0) + tables["before"].take(inputs[:, HALF - 1:-1], 0)
        *_, hidden = _attend(model.weights["near"], _absent(inputs), tables["query"].take(late, 0), tables["key"].take(inputs, 0),
                            tables["value"].take(inputs, 0), direct)
        real = targets >= 0
        ways = _branches(model, hidden[real], targets[real])
        owner = windows.text[low:low + WINDOWS_PER_STEP][np.nonzero(real)[0]]
        total -= np.bincount(owner, np.add.reduceat(np.log1p(np.exp(-ways.score)), ways.start), len(texts))
    return total / np.log(10)


def _totals(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sum of each one's values."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.concatenate((ordered[:1] == ordered[:1], ordered[1:] != ordered[:-1])))
    return ordered[first], np.add.reduceat(values.take(order, 0), first, 0) if len(first) else values


def _move(model: AttentionModel, name: str, rows: np.ndarray | slice, uphill: np.ndarray) -> None:
    """Adagrad: move distinct rows uphill, each the slower the more it has moved."""
    model.squares[name][rows] += (uphill * uphill).mean(1)
    model.weights[name][rows] += RATE * uphill / np.sqrt(model.squares[name][rows])[:, None]


def _branch_gradients(model: AttentionModel, hidden: np.ndarray, ways: Branches) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Uphill for the hidden values, for the frequent nodes, and for the other nodes that occur (rows and values)."""
    weights, low = model.weights["node"], _frequent(model)
    pull = ways.side / (1 + np.exp(ways.score))
    pulls = np.zeros((len(hidden), len(weights) - low), np.float32)
    pulls.ravel()[ways.place] = pull[ways.often]
    d_hidden = pulls @ weights[low:]
    goal, node, rest = ways.goal[ways.seldom], ways.node[ways.seldom], pull[ways.seldom, None]
    which, more = _totals(goal, rest * weights.take(node, 0))
    d_hidden[which] += more
    return d_hidden, pulls.T @ hidden, _totals(node.astype(model.tree.nodes.dtype), rest * hidden.take(goal, 0))


def _step(model: AttentionModel, inputs: np.ndarray, targets: np.ndarray) -> None:
    """One step up the likelihood of the targets."""
    w = model.weights
    embedded = w["embed"][inputs]
    late, before = embedded[:, HALF:], embedded[:, HALF - 1:-1]
    query, key, value = late @ w["query"], embedded @ w["key"], embedded @ w["value"]
    seen, found, hidden = _attend(w["near"], _absent(inputs), query, key, value, late @ w["last"] + before @ w["before"])
    real = targets >= 0
    above = hidden[real]
    d_hidden = np.zeros_like(hidden)
    d_hidden[real], d_frequent, d_others = _branch_gradients(model, above, _branches(model, above, targets[real]))
    d_hidden *= 1 - hidden * hidden
    d_score = d_hidden @ value.transpose(0, 2, 1)
    d_score -= np.einsum("ijk,ijk->ij", d_hidden, found)[..., None]
    d_score *= seen
    d_query, d_key, d_value = d_score @ key, d_score.transpose(0, 2, 1) @ query, seen.transpose(0, 2, 1) @ d_hidden
    d_embedded = d_key @ w["key"].T + d_value @ w["value"].T
    d_embedded[:, HALF:] += d_query @ w["query"].T + d_hidden @ w["last"].T
    d_embedded[:, HALF - 1:-1] += d_hidden @ w["before"].T
    pairs = {"query": (late, d_query), "key": (embedded, d_key), "value": (embedded, d_value), "last": (late, d_hidden), "before": (before, d_hidden)}
    moves = {n: a.reshape(-1, WIDTH).T @ b.reshape(-1, WIDTH) for n, (a, b) in pairs.items()}
    moves["near"] = np.bincount(np.maximum(_AGE, 0).ravel(), (d_score.sum(0) * _SEEN).ravel(), 2 * HALF).reshape(-1, WIDTH)
    for name, uphill in moves.items():
        _move(model, name, slice(None), 0.3 * uphill)
    _move(model, "node", slice(_frequent(model), None), d_frequent)
    _move(model, "node", *d_others)
    _move(model, "embed", *_totals((inputs % len(w["embed"])).ravel().astype(model.tree.nodes.dtype), d_embedded.reshape(-1, WIDTH)))


def train_attention(model: AttentionModel, blocks: Iterable[list[np.ndarray]]) -> AttentionModel:
    """Train a copy of the model on blocks of texts' ids, each window once, in a random order within its block."""
    model, rng = model.copy(), np.random.default_rng(12)
    for texts in blocks:
        windows = Windows(texts)
        order = rng.permutation(len(windows.start))
        for low in range(0, len(order), WINDOWS_PER_STEP):
            _step(model, *windows.take(order[low:low + WINDOWS_PER_STEP]))
    return model


def _subwords(path: str, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each text's subword ids, A-Z as a-z, and its end."""
    encode, lower, end = token_encoder(path), data.tobytes().lower(), _end_id(path)
    return [np.append(encode(lower[a:b].decode()), end).astype(np.int32) for a, b in pairwise(offsets.tolist())]


def _end_id(path: str) -> int:
    return int(token_encoder(path)("<|endoftext|>")[0])


def _count_subwords(texts: DataFrame, path: str) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(_end_id(path) + 1, np.int64)
        for _, data, offsets in text_blocks(batches):
            seen += np.bincount(np.concatenate(_subwords(path, data, offsets)), minlength=len(seen))
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["subword", "seen"])

    each = texts.mapInArrow(run, "subword long, seen long").groupBy("subword").agg(F.sum("seen").alias("seen")).toArrow()
    return np.bincount(each.column("subword").to_numpy(), each.column("seen").to_numpy(), _end_id(path) + 1)


_VALUES = [f"v{k}" for k in range(WIDTH)]


def _train_round(model: AttentionModel, texts: DataFrame, path: str) -> AttentionModel:
    """Train one learner on each partition; each row of weights becomes the mean over the learners, by how much they learned about it."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old = shared.value
        new = train_attention(old, (_subwords(path, data, offsets) for _, data, offsets in text_blocks(batches)))
        for name, weights in new.weights.items():
            learned = new.squares[name] - old.squares[name]
            rows = np.flatnonzero(learned > 0)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(rows), pa.string()), pa.array(rows), pa.array(learned[rows]),
                                              *(pa.array(weights[rows, k]) for k in range(WIDTH))], ["name", "row", "learned", *_VALUES])

    found = texts.mapInArrow(run, ", ".join(["name string, row long, learned float", *(f"{v} float" for v in _VALUES)]))
    means = found.groupBy("name", "row").agg(F.avg("learned").alias("learned"), *((F.sum(F.col(v) * F.col("learned")) / F.sum("learned")).alias(v) for v in _VALUES))
    model, means = model.copy(), means.toPandas()
    for name, part in means.groupby("name"):
        model.weights[name][part["row"]] = part[_VALUES]
        model.squares[name][part["row"]] += part["learned"]
    shared.unpersist()
    return model


def learn_attention(documents: DataFrame, tokenizer_path: str, *, learn_from: Column | None = None,
                    learner_bytes: int = LEARNER_BYTES) -> AttentionModel:
    """Train the model on every document with text, or on those that ``learn_from`` marks.

    Repeated rows count as often as they occur. Without any text, all subwords
    are equally likely. The weights have a fixed size, whatever the input's.
    """
    known = documents.where(F.length("text") > 0)
    if learn_from is not None:
        known = known.where(learn_from)
    # Numbers, not ids or texts, deal out the rows: equal rows must not meet in one learner.
    place = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 20)) / (1 << 20)
    texts = known.select(F.col("text").cast("string"), place.alias("place"))
    model = untrained(_count_subwords(texts.select("text"), tokenizer_path))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = ROUNDS if size > learner_bytes else (0.0, 1.0)
    for low, high in pairwise(rounds) if size else ():
        part = texts.where((F.col("place") >= low) & (F.col("place") < high)).select("text")
        model = _train_round(model, part.repartition(max(1, round(size * (high - low) / learner_bytes))), tokenizer_path)
    return model


def _word_counts(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches):
            found, times = np.unique(Words(data, offsets).hashes(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["word", "count"])

    return written(texts.mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")), "word-counts")


def score_texts(documents: DataFrame, model: AttentionModel, tokenizer_path: str, *, id_col: str = "doc_id",
                learn_from: Column | None = None, common_words: int = COMMON_WORDS) -> DataFrame:
    """Score every whole text by the attention model and by the frequencies of its words.

    Returns ``id_col``, n_tokens (words and one end), n_known (those that the
    training texts have), train_tokens, base_score (sum of the tokens' smoothed
    log10 frequencies) and score (log10 probability by the model). ``learn_from``
    marks the rows whose words are counted. A null or empty text is an end alone.
    Repeated rows, and rows without an id, are scored one by one.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col("text").cast("string"))
    learned = (documents if learn_from is None else documents.where(learn_from)).select(F.col("text").cast("string"))
    counts, ends = _word_counts(learned), learned.count()
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    tokens = totals["n"] + ends
    base = float(np.log10(tokens + totals["v"] + (ends > 0) + 1))
    common = counts.orderBy(F.desc("count"), "word").limit(common_words).orderBy("word").toArrow()
    spark = documents.sparkSession.sparkContext
    shared = spark.broadcast((model, common.column("word").to_numpy(), common.column("count").to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, times_known = shared.value
        tables, row = model.tables(), TaskContext.get().partitionId() << 40
        for rows, data, offsets in text_blocks(batches):
            words, n = Words(data, offsets), rows.num_rows
            distinct, which = np.unique(words.hashes().view(np.int64), return_inverse=True)
            at = np.searchsorted(known, distinct)
            seen = np.append(times_known, 0)[at] * (np.append(known, 0)[at] == distinct)
            pairs, times = np.unique(words.text() * max(len(distinct), 1) + which, return_counts=True)
            text, word = np.divmod(pairs, max(len(distinct), 1))
            found, rare = seen[word], seen[word] == 0
            cuts = pa.array(np.searchsorted(text[rare], np.arange(n + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                rows.column("id"), pa.array(np.arange(row, row + n)), pa.array(words.count.astype(np.int64) + 1),
                pa.array(np.bincount(text, times * (found > 0), n).astype(np.int64) + (ends > 0)),
                pa.array(np.bincount(text, times * np.log10(found + 1), n) + np.log10(ends + 1) - base * (words.count + 1)),
                pa.array(log10_probabilities(model, tables, _subwords(tokenizer_path, data, offsets))),
                pa.ListArray.from_arrays(cuts, pa.array(distinct[word[rare]])), pa.ListArray.from_arrays(cuts, pa.array(times[rare]))],
                ["id", "row", "n_tokens", "n_known", "base_score", "score", "word", "times"])
            row += n

    scored = written(docs.mapInArrow(run, T.StructType([docs.schema["id"], *T.StructType.fromDDL(
        "row long, n_tokens long, n_known long, base_score double, score double, word array<long>, times array<long>")])), "text-scores")
    asked = scored.select("row", F.explode(F.arrays_zip("word", "times")).alias("x")).select("row", "x.word", "x.times")
    rare = asked.join(counts, "word").groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("gain"))
    return scored.drop("word", "times").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"), "score")
