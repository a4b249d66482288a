"""A convolutional toxicity classifier over hashed word embeddings, trained in numpy.

A word's embedding has one entry for the whole word and one for each of several
prefixes, looked up by hash, so inflected and unseen forms of an abusive stem
are recognised. Filters of several widths slide over the words, the few strongest
responses of each filter anywhere in the text are kept (max pooling over the
text, repeated), and a logistic layer combines them, so one chance resemblance
weighs less than several. Each language, recognised from the text, has its own
threshold, chosen on all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshrink.llm.batches import ALPHANUMERIC, Words, text_blocks
from starshrink.llm.staging import beside

#: Labelled texts to learn from, at most (chosen by a hash of the id).
MAX_TRAINING_TEXTS = 4000
#: Whole word, then prefixes in bytes.
PARTS = (None, 4, 5, 6, 8)
WIDTHS, FILTERS, EPOCHS = (1, 2, 3), 4, 40
#: Responses kept of each filter.
POOLED = 3
BITS, LANGUAGE_BITS = 21, 16
#: A text is called toxic from this score on.
TOXIC_SCORE = 0.7
#: Bins of the output layer's values for one unit of them, and the last one on either side of zero.
BINS, LAST_BIN = 64, 64 * 50
_MARGIN = float(np.log(TOXIC_SCORE / (1 - TOXIC_SCORE)))


@dataclass
class _Texts:
    """Embedding slots of the words of many texts, in order; ``first`` is as in ``Words``."""

    slots: np.ndarray
    tongue: np.ndarray
    first: np.ndarray


def _slots(data: np.ndarray, offsets: np.ndarray) -> _Texts:
    words = Words(data, offsets, ALPHANUMERIC)
    hashes = words.prefix_hashes(*PARTS)
    slots = np.stack([(h >> np.uint64(64 - BITS)).astype(np.int32) for h in hashes], 1)
    for k, n in enumerate(PARTS):
        if n is not None:
            slots[words.end - words.start <= n, k] = 0  # slot 0 stands for no prefix
    return _Texts(slots, (hashes[0] & np.uint64((1 << LANGUAGE_BITS) - 1)).astype(np.int32), words.first)


def _responses(embedded: np.ndarray, stop: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Response of each filter (width, parts, filters) at each word; past the end of a text there is nothing."""
    out = embedded @ filters[0]
    place = np.arange(len(embedded))
    for k in range(1, len(filters)):
        out[:-k] += (embedded[k:] * (place[:-k] + k < stop[:-k])[:, None]) @ filters[k]
    return out


def _strongest(found: np.ndarray, first: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``POOLED`` strongest responses of each filter in each text, with their words; clears them in ``found``.

    ``first`` has the first word of each text, all of which have words.
    """
    tops, places = [], []
    for _ in range(POOLED):
        top = np.maximum.reduceat(found, first, 0)
        place = np.zeros(top.shape, np.int64)
        row, column = np.nonzero(found == top[text])
        place[text[row], column] = row
        found[place, np.arange(found.shape[1])] = -np.inf
        tops.append(top)
        places.append(place)
    return np.concatenate(tops, 1), np.concatenate(places, 1)


@dataclass
class ToxicityModel:
    """Embeddings (slots by parts), filters by width, output layer and the threshold of each language."""

    embeddings: np.ndarray
    languages: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def embed(self, slots: np.ndarray) -> np.ndarray:
        return np.stack([self.embeddings[k].take(slots[:, k]) for k in range(len(PARTS))], 1).astype(np.float32)

    def language(self, texts: _Texts) -> np.ndarray:
        """The likeliest language of each text by its words; 0 for a text without words."""
        total = np.zeros((len(texts.first) - 1, self.languages.shape[1]))
        full = np.flatnonzero(np.diff(texts.first))
        if len(full):
            total[full] = np.add.reduceat(self.languages[texts.tongue], texts.first[full], 0)
        return total.argmax(1)

    def pooled(self, embedded: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The strongest responses of each filter in each text, none below zero."""
        out = np.zeros((len(first) - 1, len(self.output)), np.float32)
        full, stop = np.flatnonzero(np.diff(first)), np.repeat(first[1:], np.diff(first))
        if len(full):
            text = np.repeat(np.arange(len(full)), np.diff(first)[full])
            found = [_strongest(_responses(embedded, stop, f), first[full], text)[0] for f in self.filters]
            out[full] = np.maximum(np.concatenate(found, 1), 0)
        return out

    def logits(self, texts: _Texts) -> np.ndarray:
        return self.pooled(self.embed(texts.slots), texts.first) @ self.output + self.bias

    def score(self, texts: _Texts) -> np.ndarray:
        past = self.logits(texts) - self.thresholds[self.language(texts)] + _MARGIN
        return 1 / (1 + np.exp(-np.clip(past, -500, 500)))


def _log_odds(texts: _Texts, toxic: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """How much each slot speaks for toxicity, by the chosen texts that have it; rare slots stay near zero."""
    text = np.repeat(np.arange(len(toxic)), np.diff(texts.first))
    base, weight = toxic[chosen].mean(), 4.0
    out = np.zeros((len(PARTS), 1 << BITS), np.float16)
    for k in range(len(PARTS)):
        seen = np.unique(text[chosen[text]].astype(np.int64) << BITS | texts.slots[chosen[text], k])
        slot, bad = seen & ((1 << BITS) - 1), toxic[seen >> BITS]
        slots, at = np.unique(slot, return_inverse=True)
        yes, every = np.bincount(at, bad), np.bincount(at)
        out[k, slots] = np.log((yes + weight * base) / (every - yes + weight * (1 - base))) - np.log(base / (1 - base))
    out[:, 0] *= np.array([n is None for n in PARTS])
    return out


def _fit_filters(model: ToxicityModel, embedded: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> None:
    """Train filters and output layer by Adam on the logistic loss; both classes weigh the same."""
    stop = np.repeat(first[1:], np.diff(first))
    full = np.flatnonzero(np.diff(first))
    weight = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    params = [*model.filters, model.output, np.array([model.bias], np.float32)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    text, kept = np.repeat(np.arange(len(full)), np.diff(first)[full]), POOLED * FILTERS
    for epoch in range(1, EPOCHS + 1):
        pooled, places = np.zeros((len(toxic), len(model.output)), np.float32), []
        for w, filters in enumerate(params[:len(WIDTHS)]):
            top, place = _strongest(_responses(embedded, stop, filters), first[full], text)
            pooled[full, w * kept:(w + 1) * kept] = np.maximum(top, 0)
            places.append(place)
        logits = pooled @ params[-2] + params[-1]
        slope = (1 / (1 + np.exp(-logits)) - toxic) * weight
        through = slope[:, None] * params[-2] * (pooled > 0)
        grads = []
        for w, filters in enumerate(params[:len(WIDTHS)]):
            grad = np.zeros_like(filters)
            for k in range(len(filters)):
                at = np.minimum(places[w] + k, len(embedded) - 1)
                inside = (places[w] + k < first[full + 1][:, None]) * through[full, w * kept:(w + 1) * kept]
                grad[k] = np.einsum("tfp,tf->pf", embedded[at], inside).reshape(len(PARTS), POOLED, FILTERS).sum(1)
            grads.append(grad)
        grads += [pooled.T @ slope + 1e-4 * params[-2], slope.sum(keepdims=True)]
        for p, g, (m, v) in zip(params, grads, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= (0.05 * (m / (1 - 0.9**epoch)) / (np.sqrt(v / (1 - 0.99**epoch)) + 1e-8)).astype(p.dtype)
    model.bias = float(params[-1][0])


def _bins(logits: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(logits * BINS), -LAST_BIN, LAST_BIN).astype(np.int64) + LAST_BIN


def _threshold(counts: np.ndarray) -> float:
    """The cut with the best F1, halfway between the two bins it separates; ``counts`` has harmless and toxic texts by bin."""
    full = np.flatnonzero(counts.sum(0))[::-1]
    hits, every = np.cumsum(counts[1, full]), np.cumsum(counts[:, full].sum(0))
    best = int((2 * hits / (every + hits[-1])).argmax())
    following = full[best + 1] + 1 if best + 1 < len(full) else full[best]
    return float((full[best] + following) / 2 - LAST_BIN) / BINS


def set_thresholds(model: ToxicityModel, counts: np.ndarray) -> None:
    """Choose each language's threshold from its texts' counts by label and bin; one with few toxic texts gets the common one."""
    model.thresholds = np.full(len(counts), _threshold(counts.sum(0)))
    for k in np.flatnonzero(counts[:, 1].sum(1) >= 10):
        model.thresholds[k] = _threshold(counts[k])


def fit_toxicity(texts: _Texts, toxic: np.ndarray, language: np.ndarray, n_languages: int) -> tuple[ToxicityModel, np.ndarray] | None:
    """Fit the classifier; None if only one label occurs. ``language`` is -1 where it is unknown.

    Also counts the texts by language, label and bin, for the thresholds.
    """
    if not toxic.any() or toxic.all():
        return None
    rng = np.random.default_rng(7)
    words = np.bincount(np.repeat(np.maximum(language, 0), np.diff(texts.first)) * (1 << LANGUAGE_BITS) + texts.tongue,
                        np.repeat(language >= 0, np.diff(texts.first)), max(n_languages, 1) << LANGUAGE_BITS).reshape(-1, 1 << LANGUAGE_BITS)
    tongues = np.log((words + 0.1) / (words.sum(1, keepdims=True) + 0.1 * words.shape[1])).T.astype(np.float32)
    filters = [np.abs(rng.normal(0.2, 0.1, (w, len(PARTS), FILTERS))).astype(np.float32) / w for w in WIDTHS]
    model = ToxicityModel(np.zeros((len(PARTS), 1)), tongues, filters, np.full(len(WIDTHS) * POOLED * FILTERS, 0.05, np.float32), -1.0)
    # Each half is embedded by what the other half teaches: a text's own label must not show in its features.
    half = np.zeros(len(toxic), bool)
    for label in (False, True):
        half[np.flatnonzero(toxic == label)[::2]] = True
    embedded = np.zeros((len(texts.slots), len(PARTS)), np.float32)
    for side in (half, ~half):
        other = ~side
        if toxic[other].any() and not toxic[other].all():
            model.embeddings = _log_odds(texts, toxic, other)
            mine = np.repeat(side, np.diff(texts.first))
            embedded[mine] = model.embed(texts.slots[mine])
    _fit_filters(model, embedded, texts.first, toxic)
    logits = model.pooled(embedded, texts.first) @ model.output + model.bias
    counts = np.zeros((tongues.shape[1], 2, 2 * LAST_BIN + 1), np.int64)
    np.add.at(counts, (model.language(texts), toxic.astype(np.int64), _bins(logits)), 1)
    model.embeddings = _log_odds(texts, toxic, np.ones(len(toxic), bool))
    return model, counts


def _count_scores(documents: DataFrame, known: DataFrame, model: ToxicityModel, id_col: str) -> pa.Table:
    """Number of labelled documents by language, label and bin. Texts are scored where they lie; only ids and bins are joined."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            texts = _slots(data, offsets)
            yield pa.RecordBatch.from_arrays([rows.column(id_col), pa.array(shared.value.language(texts)), pa.array(_bins(shared.value.logits(texts)))],
                                             [id_col, "tongue", "bin"])

    docs = documents.select(id_col, F.col("text").cast("string"))
    return (docs.mapInArrow(run, beside(docs, id_col, "tongue long, bin long")).join(known, id_col)
            .groupBy("tongue", "label", "bin").agg(F.count(F.lit(1)).alias("n")).toArrow())


def learn_toxicity(documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", label_col: str = "toxic",
                   lang_col: str = "lang", learn_from: Column | None = None,
                   max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel | None:
    """Fit the classifier on labelled documents: all of them, or about ``max_texts`` chosen by a hash of the id.

    The thresholds follow from the scores of all labelled documents. Those it is
    fitted on are scored by what the others teach, so their own labels do not show.

    ``learn_from`` is a condition on the id. Rows with a null label teach
    nothing. None (nothing learned) if the rows do not show both labels.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    if learn_from is not None:
        known = known.where(learn_from)
    luck = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 30))
    share = min(1.0, max_texts / max(known.count(), 1))
    known = known.groupBy(id_col).agg((F.max(F.col(label_col).cast("int")) > 0).cast("int").alias("label"))
    chosen = luck < int(share * (1 << 30))
    rows = (documents.where(chosen).select(id_col, F.col("text").cast("string"), F.col(lang_col).cast("string").alias("lang"))
            .join(known.where(chosen), id_col).select(id_col, "text", "lang", "label").orderBy(id_col, "text", "lang").toArrow())
    tongues = sorted({x for x in rows.column("lang").to_pylist() if x is not None})
    language = np.array([tongues.index(x) if x is not None else -1 for x in rows.column("lang").to_pylist()], np.int64)
    parts = [_slots(data, offsets) for _, data, offsets in text_blocks(rows.to_batches())]
    if not parts:
        return None
    words = np.concatenate([np.diff(p.first) for p in parts])
    texts = _Texts(np.concatenate([p.slots for p in parts]), np.concatenate([p.tongue for p in parts]),
                   np.concatenate(([0], np.cumsum(words))))
    fitted = fit_toxicity(texts, rows.column("label").to_numpy() > 0, language, len(tongues))
    if fitted is None:
        return None
    model, counts = fitted
    if share < 1:
        others = _count_scores(documents.where(~chosen), known.where(~chosen), model, id_col)
        np.add.at(counts, tuple(others.column(n).to_numpy() for n in ("tongue", "label", "bin")), others.column("n").to_numpy())
    set_thresholds(model, counts)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, *, id_col: str = "doc_id") -> DataFrame:
    """Score every whole text: ``id_col``, score (0 to 1) and predicted (1 from ``TOXIC_SCORE`` on).

    A null or empty text is scored like any text without words; without a
    model every score is 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            score = shared.value.score(_slots(data, offsets)) if shared.value else np.zeros(rows.num_rows)
            yield pa.RecordBatch.from_arrays(
                [rows.column(id_col), pa.array(score), pa.array((score >= TOXIC_SCORE).astype(np.int32))], [id_col, "score", "predicted"])

    docs = documents.select(id_col, F.col("text").cast("string"))
    return docs.mapInArrow(run, beside(docs, id_col, "score double, predicted int"))
