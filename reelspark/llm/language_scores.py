"""How likely each text is, by a causal self-attention model and by word counts.

The attention model reads subword ids. Its output is factored: attention over the
tokens before gives the probability of the next token's class, and counts over all
training texts give a token's probability within its class. Frequent tokens are
classes of their own; the others are grouped by the frequent token that they follow
most.

The model learns from every token of every training text. The texts are dealt into
growing parts (``SHARES``). For each part, every task trains on its own texts in numpy,
starting from the weights so far, and Spark averages what the tasks learned, weighted
by their tokens. An id's input vector is the sum of two rows of a small table, so that
the weights stay small enough to average however many tasks there are.

A text is scored in windows of ``WINDOW`` tokens that overlap by half. A window
scores its second half only, the first one all, so that every token is scored once
and with enough tokens before it. The window's tokens are attended to in one
batch under a causal mask.

The base score takes each word by itself, with its count over all training texts.
Counts of the ``COMMON_WORDS`` most frequent words go to every task; all other
words are looked up by a join.

A null or empty text is its end token alone. Rows without a doc_id are left out,
rows that share one are scored separately. With nothing to learn from, the model keeps\nits starting weights; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelspark.llm.common import read_table, saved, slices
from reelspark.llm.shingles import mixed, word_hashes
from reelspark.llm.word_pieces import WordEncoder, tokenizer_file, word_encoder

VOCABULARY = 49408
END_PIECE = VOCABULARY - 1
FREQUENT = 64  # classes of one token; as many groups hold the others
CLASSES = 2 * FREQUENT
WIDTH, WINDOW = 16, 32
ROWS = 1024  # input rows of each of the two choices
FIT_BATCH = 64
# Sixteenths of the training texts in each part, and the step size of learning from it.
SHARES = ((1, 0.01), (1, 0.01), (2, 0.006), (4, 0.004), (8, 0.002))
MODEL_GROUPS = 1000  # weights are averaged in so many groups first
LEARNED = "part int, tokens long, weights binary"
COMMON_WORDS = 200_000
END_WORD = 0  # stands for the hash of a text's end
SMOOTHING = 0.1
SCORED_CHARACTERS = 500_000  # scored at once; each takes up to 60 bytes of a task's memory


def _pieces(encoder: WordEncoder, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all texts, each with an end piece, and where each text starts."""
    ids, starts = encoder.encode(texts)
    return np.insert(ids, starts[1:], END_PIECE).astype(np.int64), starts + np.arange(len(starts))


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each with its end, and where each text starts."""
    words, starts = word_hashes(texts)
    return np.insert(words.view(np.int64), starts[1:], END_WORD), starts + np.arange(len(starts))


def _count(tokenizer: str):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Counts of words, and of subword ids as kind 1."""
        encoder, pieces = word_encoder(tokenizer), np.zeros(VOCABULARY, np.int64)
        for batch in slices(batches):
            texts = batch["text"].tolist()
            pieces += np.bincount(_pieces(encoder, texts)[0], minlength=VOCABULARY)
            words, counts = np.unique(_words(texts)[0], return_counts=True)
            yield pd.DataFrame({"kind": 0, "token": words, "n": counts})
        used = np.flatnonzero(pieces)
        yield pd.DataFrame({"kind": 1, "token": used, "n": pieces[used]})
    return count


def _times(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``x @ weights`` as one product over all windows."""
    return (x.reshape(-1, x.shape[-1]) @ weights).reshape(*x.shape[:-1], -1)


def input_rows(counts: np.ndarray) -> np.ndarray:
    """The two input rows of every subword id; the most frequent ids have a first row to themselves."""
    rank = np.empty(VOCABULARY, np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(VOCABULARY)
    spread, half = mixed(np.arange(1, VOCABULARY + 1, dtype=np.uint64)), ROWS // 2
    first = np.where(rank < half, rank, half + (spread % np.uint64(half)).astype(np.int64))
    return np.stack((first, ROWS + ((spread >> np.uint64(32)) % np.uint64(ROWS)).astype(np.int64)))


class AttentionModel:
    """One causal self-attention layer over subword ids, with its training step."""

    SHAPES = {"embed": (2 * ROWS, WIDTH), "place": (WINDOW, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH),
              "v": (WIDTH, WIDTH), "out": (2 * WIDTH, CLASSES), "bias": (CLASSES,)}

    def __init__(self, rows: np.ndarray, weights: bytes | None = None):
        self._rows, self._steps = rows, 0
        if weights is None:
            rng = np.random.default_rng(9)
            self.w = {k: rng.normal(0, 0.2, s).astype(np.float32) for k, s in self.SHAPES.items()}
            self.w["bias"][:] = 0
        else:
            ends = np.cumsum([np.prod(s) for s in self.SHAPES.values()])
            parts = np.split(np.frombuffer(weights, np.float32), ends[:-1])
            self.w = {k: p.reshape(s).copy() for (k, s), p in zip(self.SHAPES.items(), parts)}
        self._first, self._second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))

    def weights(self) -> bytes:
        return b"".join(v.tobytes() for v in self.w.values())

    def embedded(self) -> np.ndarray:
        """The input vector of every subword id."""
        return self.w["embed"][self._rows[0]] + self.w["embed"][self._rows[1]]

    def _attend(self, x: np.ndarray, scored: int):
        """Logits for the tokens after the last ``scored`` places of each window of input vectors."""
        w, n = self.w, x.shape[1]
        x = x + w["place"][WINDOW - n:]
        late = x[:, n - scored:]
        q, k, v = _times(late, w["q"]), _times(x, w["k"]), _times(x, w["v"])
        a = q @ k.transpose(0, 2, 1) / np.float32(WIDTH ** 0.5)
        a += np.triu(np.full((scored, n), -1e9, np.float32), n - scored + 1)
        a = np.exp(a - a.max(2, keepdims=True))
        a /= a.sum(2, keepdims=True)
        both = np.concatenate((a @ v, late), 2)
        logits = _times(both, w["out"])
        logits += w["bias"]
        return logits, (x, q, k, v, a, both)

    def log_probabilities(self, x: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log probability of each target class; targets follow the last places."""
        logits, _ = self._attend(x, targets.shape[1])
        logits -= logits.max(2, keepdims=True)
        right = np.take_along_axis(logits, targets[:, :, None], 2)[:, :, 0]
        return right - np.log(np.exp(logits, out=logits).sum(2))

    def gradients(self, ids: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean loss over full windows changes with each weight."""
        w, scale = self.w, np.float32(WIDTH ** 0.5)
        rows = self._rows[:, ids.ravel()]
        x = (w["embed"][rows[0]] + w["embed"][rows[1]]).reshape(*ids.shape, WIDTH)
        d, (x, q, k, v, a, both) = self._attend(x, ids.shape[1])
        d -= d.max(2, keepdims=True)
        np.exp(d, out=d)
        d /= d.sum(2, keepdims=True)
        flat = d.reshape(-1, CLASSES)
        flat[np.arange(len(flat)), targets.ravel()] -= 1
        flat /= np.float32(targets.size)
        d_both = _times(d, w["out"].T)
        d_mixed = d_both[:, :, :WIDTH]
        d_a = d_mixed @ v.transpose(0, 2, 1)
        d_a = a * (d_a - (d_a * a).sum(2, keepdims=True)) / scale
        d_q, d_k, d_v = d_a @ k, d_a.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ d_mixed
        d_x = d_both[:, :, WIDTH:] + _times(d_q, w["q"].T) + _times(d_k, w["k"].T) + _times(d_v, w["v"].T)
        over = lambda left, right: left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])
        each = d_x.reshape(-1, WIDTH).T
        embed = np.stack([np.bincount(rows[0], e, 2 * ROWS) + np.bincount(rows[1], e, 2 * ROWS) for e in each], 1)
        return {"embed": embed.astype(np.float32), "place": d_x.sum(0), "q": over(x, d_q), "k": over(x, d_k),
                "v": over(x, d_v), "out": over(both, d), "bias": flat.sum(0)}

    def learn(self, ids: np.ndarray, targets: np.ndarray, rate: float) -> None:
        """One Adam step."""
        self._steps += 1
        for name, g in self.gradients(ids, targets).items():
            first, second = self._first[name], self._second[name]
            first += np.float32(0.1) * (g - first)
            second += np.float32(0.01) * (g * g - second)
            size = np.sqrt(second / np.float32(1 - 0.99 ** self._steps)) + np.float32(1e-8)
            self.w[name] -= np.float32(rate / (1 - 0.9 ** self._steps)) * first / size


def _leaders(tokenizer: str, own: np.ndarray):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How often each rare subword id has each frequent one as the latest before it."""
        encoder = word_encoder(tokenizer)
        for batch in slices(batches):
            ids, _ = _pieces(encoder, batch["text"].tolist())
            marks = np.maximum.accumulate(np.where(own[ids] >= 0, np.arange(len(ids)), -1))
            before = np.append(-1, marks[:-1])
            rare = (own[ids] < 0) & (before >= 0)
            pairs, n = np.unique(ids[rare] * FREQUENT + own[ids[before[rare]]], return_counts=True)
            yield pd.DataFrame({"token": pairs // FREQUENT, "leader": pairs % FREQUENT, "n": n})
    return count


def token_classes(training: DataFrame, counts: np.ndarray, tokenizer: str) -> np.ndarray:
    """The class of every subword id."""
    frequent = np.argsort(-counts, kind="stable")[:FREQUENT]
    own = np.full(VOCABULARY, -1)
    own[frequent] = np.arange(FREQUENT)
    pairs = training.select("text").mapInPandas(_leaders(tokenizer, own), "token int, leader int, n long")
    best = pairs.groupBy("token", "leader").agg(F.sum("n").alias("n")).groupBy("token").agg(
        F.max(F.struct("n", "leader"))["leader"].alias("leader")).toPandas()  # one row for each id at most
    classes = FREQUENT + np.arange(VOCABULARY) % FREQUENT
    classes[best["token"].to_numpy(np.int64)] = FREQUENT + best["leader"].to_numpy(np.int64)
    classes[frequent] = np.arange(FREQUENT)
    return classes


def within_classes(counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The natural log probability of every subword id within its class."""
    smooth = counts + SMOOTHING
    return np.log(smooth / np.bincount(classes, smooth, CLASSES)[classes])


def _learn(tokenizer: str, rows: np.ndarray, classes: np.ndarray, weights: bytes, rate: float):
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The weights after a task's texts, each of whose tokens is predicted once."""
        encoder, model, tokens = word_encoder(tokenizer), AttentionModel(rows, weights), 0
        rng = np.random.default_rng(4)
        for batch in slices(batches):
            ids, _ = _pieces(encoder, batch["text"].tolist())
            count = -(-len(ids) // WINDOW)
            running = np.full(count * WINDOW + 1, END_PIECE)
            running[1:len(ids) + 1] = ids
            before, after = running[:-1].reshape(-1, WINDOW), classes[running[1:]].reshape(-1, WINDOW)
            for part in np.array_split(rng.permutation(count), -(-count // FIT_BATCH)):
                model.learn(before[part], after[part], rate)
            tokens += len(ids)
        if tokens:
            yield pd.DataFrame({"part": [TaskContext.get().partitionId() % MODEL_GROUPS], "tokens": [tokens],
                                "weights": [model.weights()]})
    return learn


def _average(group: pd.DataFrame) -> pd.DataFrame:
    """The mean of some weights by the tokens behind them, as part 0."""
    tokens, total = group["tokens"].to_numpy(), np.float64(0)
    for n, weights in zip(tokens, group["weights"]):
        total = total + np.frombuffer(weights, np.float32) * (n / tokens.sum())
    return pd.DataFrame({"part": [0], "tokens": [tokens.sum()], "weights": [total.astype(np.float32).tobytes()]})


def fit_attention(training: DataFrame, rows: np.ndarray, classes: np.ndarray, tokenizer: str) -> bytes:
    """The attention model's weights, learned from all texts."""
    weights, done = AttentionModel(rows).weights(), 0
    share = F.pmod(F.xxhash64("doc_id"), F.lit(16))
    for size, rate in SHARES:
        part = training.filter((share >= done) & (share < done + size)).select("text")
        learned = part.mapInPandas(_learn(tokenizer, rows, classes, weights, rate), LEARNED)
        for _ in range(2):  # in groups, then the groups' means
            learned = learned.groupBy("part").applyInPandas(_average, LEARNED)
        mean = learned.collect()  # one row, or none for an empty part
        weights, done = bytes(mean[0]["weights"]) if mean else weights, done + size
    return weights


def attention_scores(model: AttentionModel, classes: np.ndarray, within: np.ndarray,
                     ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The log10 probability of each text, given all ids and where each text starts."""
    half, own, vectors = WINDOW // 2, classes[ids], model.embedded()
    scores = within[ids].astype(np.float64)
    sizes = np.diff(starts)
    # A token's inputs are the tokens before it; before a text stands an end.
    inputs = np.concatenate(([END_PIECE], ids[:-1]))
    inputs[starts[:-1]] = END_PIECE
    # Windows start half a window apart and score their later half. The first half
    # window of a text is scored on its own.
    count = -(-sizes // half)
    text = np.repeat(np.arange(len(sizes)), count)
    at = starts[text] + half * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    first = np.isin(at, starts[:-1])
    limit = starts[text + 1]
    for head in (True, False):
        chosen = np.flatnonzero(first == head)
        for part in np.array_split(chosen, max(1, len(chosen) // 128)):
            scored = at[part][:, None] + np.arange(half)
            real = scored < limit[part][:, None]
            scored = np.minimum(scored, len(ids) - 1)
            seen = scored if head else np.concatenate((at[part][:, None] + np.arange(-half, 0), scored), 1)
            if len(part):
                logs = model.log_probabilities(vectors[inputs[seen]], own[scored])
                scores[scored[real]] += logs[real]
    return np.add.reduceat(scores, starts[:-1]) / np.log(10) if len(sizes) else np.empty(0)


def score_documents(docs: DataFrame, held_out: Column, tokenizer: str | None = None) -> DataFrame:
    """Score all documents with what the ones not held out teach."""
    tokenizer = tokenizer or tokenizer_file()
    docs = docs.filter("doc_id is not null").select("doc_id", "text", held_out.alias("held_out"))
    training = docs.filter(~F.col("held_out"))
    counts = saved(training.select("text").mapInPandas(_count(tokenizer), "kind int, token long, n long").groupBy(
        "kind", "token").agg(F.sum("n").alias("n")), "token-counts")
    words = counts.filter("kind = 0").select("token", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Written first: collecting the limit itself would send that many words of every task to the driver.
    common = saved(words.orderBy(F.desc("n"), "token").limit(COMMON_WORDS), "common-words").toPandas().sort_values("token")
    pieces = counts.filter("kind = 1").toPandas()  # one row for each id of the vocabulary at most
    piece_counts = np.zeros(VOCABULARY, np.int64)
    piece_counts[pieces["token"]] = pieces["n"]
    rows, classes = input_rows(piece_counts), token_classes(training, piece_counts, tokenizer)
    weights, within = fit_attention(training, rows, classes, tokenizer), within_classes(piece_counts, classes)
    known, known_n = common["token"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    divisor = total + SMOOTHING * (distinct + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, fitted = word_encoder(tokenizer), AttentionModel(rows, weights)
        logs = np.append(np.log10((known_n + SMOOTHING) / divisor), 0.0)
        for batch in slices(batches, size=SCORED_CHARACTERS):
            texts = batch["text"].tolist()
            tokens, starts = _words(texts)
            place = np.searchsorted(known, tokens)
            found = np.append(known, 0)[place] == tokens
            found &= place < len(known)
            rare = [tokens[a:b][~found[a:b]] for a, b in zip(starts[:-1], starts[1:])]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": np.diff(starts),
                "n_common": np.add.reduceat(found.astype(np.int64), starts[:-1]),
                "common_score": np.add.reduceat(np.where(found, logs[np.where(found, place, -1)], 0), starts[:-1]),
                "score": attention_scores(fitted, classes, within, *_pieces(encoder, texts)), "rare": rare})

    scored = saved(docs.mapInPandas(score, "doc_id long, held_out boolean, n_tokens long, n_common long, "
                                           "common_score double, score double, rare array<long>"), "scores")
    # Rows with the same id and the same rare words get the same sum.
    scored = scored.withColumn("key", F.xxhash64("doc_id", "rare"))
    row = scored.select("key", "rare").filter(F.size("rare") > 0).dropDuplicates(["key"])
    looked_up = row.select("key", F.explode("rare").alias("token")).join(words, "token", "left")
    log = F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / F.lit(float(divisor or 1)))
    sums = looked_up.groupBy("key").agg(F.sum(log).alias("rare_score"), F.count("n").alias("n_rare"))
    return scored.drop("rare").join(sums, "key", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def document_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of them, by id, is held out from learning."""
    return score_documents(read_table(spark, table_dir, "documents"),
                           F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
