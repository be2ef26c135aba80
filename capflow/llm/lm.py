"""A gated recurrent language model: trained in parallel by Spark tasks, and scoring whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.llm.hashing import VALUE, chunks, mixed, word_bounds, word_hashes
from capflow.llm.storage import store

#: Units of the recurrent state, classes of frequent words, and words in each of them.
UNITS, CLASSES, CLASS_WORDS = 16, 32, 64
TOP = CLASSES * CLASS_WORDS
#: Classes of the other words, by their last two bytes; a word's hash holds its class in the lowest bits.
ENDINGS = 64
#: The hash of a text's end, which counts as a word, and its symbol.
END, END_SYMBOL = np.uint64(0x5851F42D4C957F00), 0
SMOOTHING = 0.1
#: Words that every task holds with their counts; those of rarer words are joined.
HELD_WORDS = 1 << 19
#: Streams of text that are trained on side by side, steps that errors are carried back, and step size.
STREAMS, STEPS, RATE = 1024, 16, 0.1
#: Each training document is read in one of so many rounds; after a round the tasks' models are averaged.
ROUNDS = 4
#: States for which outputs are computed together, and parts in which models are averaged.
OUTPUT_ROWS, PIECES = 1 << 15, 8
#: Texts that a task holds as words at once.
TEXTS = 4000


def token_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of a chunk of texts with an end after each text, and where the texts start (and end)."""
    begins, ends = word_bounds(data, starts)
    before = np.where(ends > begins, VALUE[data[ends - 1]], np.uint64(0)) if len(ends) else np.zeros(0, np.uint64)
    ending = mixed(VALUE[data[ends]] + np.uint64(3) * before) % np.uint64(ENDINGS)
    words = word_hashes(data, begins, ends) & ~np.uint64(ENDINGS - 1) | ending
    firsts = np.searchsorted(begins, starts)
    return np.insert(words, firsts[1:], END), firsts + np.arange(len(starts))


def batch_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """As `token_hashes`, for all texts of a batch."""
    found, firsts, n = [], [np.zeros(1, np.int64)], 0
    for _, data, starts in chunks(batch["text"]):
        tokens, at = token_hashes(data, starts)
        found.append(tokens)
        firsts.append(at[1:] + n)
        n += len(tokens)
    return np.concatenate([np.zeros(0, np.uint64), *found]), np.concatenate(firsts)


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (as a hash) occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words, n = np.unique(batch_tokens(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Counts and model symbols of the most frequent words, and totals over all of them.

    The TOP most frequent words have symbols of their own, in order of
    frequency after the end. All others share the symbol of their ending.
    """

    def __init__(self, counts: DataFrame):
        size = F.floor(F.log2("n") * 16)
        sizes = sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).collect(), reverse=True)
        held, least = 0, float("inf")
        for row in sizes:
            held += row.words
            if held > HELD_WORDS:
                break
            least = row.size
        table = counts.where(size >= least).toArrow()
        words, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
        if END not in words:
            words, n = np.append(words, END), np.append(n, 0)
        order = np.argsort(words)
        self.words, self.n = words[order], n[order]
        self.symbols = np.full(len(words), -1, np.int32)
        by_count = np.lexsort((self.words, -self.n, self.words != END))[:TOP]
        self.symbols[by_count] = np.arange(len(by_count))
        self.top_counts = np.zeros(TOP)
        self.top_counts[:len(by_count)] = self.n[by_count]

        ending = F.col("word").bitwiseAND(ENDINGS - 1).cast("int")
        totals = {r.ending: r for r in counts.groupBy(ending.alias("ending")).agg(
            F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
        mass = np.array([totals[e].n + SMOOTHING * totals[e].words if e in totals else 0 for e in range(ENDINGS)])
        own = by_count[self.n[by_count] > 0]
        np.subtract.at(mass, (self.words[own] % np.uint64(ENDINGS)).astype(int), self.n[own] + SMOOTHING)
        #: For each ending the smoothed count of its words without symbols, with one for all unknown words.
        self.other_mass = np.maximum(mass, 0) + SMOOTHING
        self.total = sum(r.n for r in totals.values())
        self.distinct = sum(r.words for r in totals.values())

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol and count of each word; the count is -1 for words that are not held."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[at] == words
        symbols = np.where(held, self.symbols[at], -1)
        others = symbols < 0
        symbols[others] = TOP + (words[others] % np.uint64(ENDINGS)).astype(np.int32)
        return symbols, np.where(held, self.n[at], -1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of each row, in place, and their sum. States are within 1, so that no score is near overflow."""
    np.exp(x, out=x)
    return x, x @ np.ones((x.shape[1], 1), x.dtype)


def log_share(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of the chosen column's share in a softmax of each row."""
    own = x[np.arange(len(x)), chosen]
    return own - np.log(exponentials(x)[1][:, 0])


def share_errors(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The softmax of each row, less 1 in the chosen column."""
    shares, total = exponentials(x)
    shares /= total
    shares[np.arange(len(x)), chosen] -= 1
    return shares


class Model:
    """Parameters of the model, with the sums of squared gradients that set their step sizes.

    A state follows the symbols read so far through a reset and an update gate.
    From it, a softmax gives the class of the next word, and another one the
    word in a class of frequent words.
    """

    SHAPES = {"inputs": (TOP + ENDINGS, 3 * UNITS), "recurrent": (UNITS, 3 * UNITS),
              "to_class": (UNITS, CLASSES + ENDINGS), "class_bias": (1, CLASSES + ENDINGS),
              "to_word": (CLASSES, UNITS, CLASS_WORDS), "word_bias": (CLASSES, 1, CLASS_WORDS)}
    SIZE = sum(int(np.prod(s)) for s in SHAPES.values())

    def __init__(self, values: np.ndarray):
        """values: the parameters, then their sums of squares, as two rows."""
        self.values, at = values, 0
        self.p: dict[str, np.ndarray] = {}
        self.squares: dict[str, np.ndarray] = {}
        for name, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            self.p[name], self.squares[name] = (v[at:at + size].reshape(shape) for v in values)
            at += size

    @classmethod
    def initial(cls, vocabulary: Vocabulary, seed: int = 0) -> Model:
        """Before training, the outputs give the frequency of each word, whatever came before."""
        model, rng = cls(np.zeros((2, cls.SIZE), np.float32)), np.random.default_rng(seed)
        model.values[1] = 1e-6
        model.p["inputs"][:] = rng.normal(0, 0.3, model.p["inputs"].shape)
        model.p["inputs"][:, UNITS:2 * UNITS] += 2  # states change slowly at first
        model.p["recurrent"][:] = rng.normal(0, 0.2, model.p["recurrent"].shape)
        in_class = vocabulary.top_counts.reshape(CLASSES, 1, CLASS_WORDS)
        mass = np.concatenate([in_class.sum(axis=(1, 2)), vocabulary.other_mass])
        model.p["class_bias"][:] = np.log(np.maximum(mass, 1e-9) / mass.sum())
        model.p["word_bias"][:] = np.log(np.maximum(in_class, 1e-9) / np.maximum(in_class.sum(axis=2, keepdims=True), 1e-9))
        return model

    def step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and the gates and the proposal that it comes from."""
        x, u = self.p["inputs"][symbols], self.p["recurrent"]
        gates = sigmoid(x[:, :2 * UNITS] + state @ u[:, :2 * UNITS])
        reset, keep = gates[:, :UNITS], gates[:, UNITS:]
        proposal = np.tanh(x[:, 2 * UNITS:] + (reset * state) @ u[:, 2 * UNITS:])
        return keep * (state - proposal) + proposal, reset, keep, proposal

    @staticmethod
    def class_of(symbols: np.ndarray) -> np.ndarray:
        return np.where(symbols < TOP, symbols // CLASS_WORDS, symbols - TOP + CLASSES)

    def by_class(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The places of the words of each class of frequent words that occurs."""
        classes = symbols // CLASS_WORDS
        order = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(ends)):
            yield c, order[ends[c]:ends[c + 1]]

    def outputs(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The log probability of each symbol after its state."""
        found = log_share(states @ self.p["to_class"] + self.p["class_bias"], self.class_of(symbols))
        for c, rows in self.by_class(symbols):
            found[rows] += log_share(states[rows] @ self.p["to_word"][c] + self.p["word_bias"][c], symbols[rows] % CLASS_WORDS)
        return found

    def score(self, symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The log probability of each text. All texts advance together, the longest ones first in order."""
        lengths = np.diff(firsts)
        order = np.argsort(-lengths, kind="stable")
        starts, total = firsts[:-1][order], np.zeros(len(lengths))
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        state, last = np.zeros((len(lengths), UNITS), np.float32), np.full(len(lengths), END_SYMBOL)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        rows = 0
        for t, n in enumerate(running):
            state = self.step(last[:n], state[:n])[0]
            last = symbols[starts[:n] + t]
            waiting.append((state, last))
            rows += n
            if rows >= OUTPUT_ROWS or t == len(running) - 1:
                found = self.outputs(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
                texts = np.concatenate([np.arange(len(s)) for s, _ in waiting])
                total += np.bincount(texts, found, len(total))
                waiting, rows = [], 0
        result = np.zeros(len(lengths))
        result[order] = total
        return result

    def update(self, name: str, gradient: np.ndarray, at: object = slice(None)) -> None:
        self.squares[name][at] += gradient ** 2
        self.p[name][at] -= RATE * gradient / np.sqrt(self.squares[name][at])

    def train(self, symbols: np.ndarray) -> None:
        """Read texts once, as streams side by side, and carry errors back through STEPS symbols at a time."""
        n = max(1, min(STREAMS, len(symbols) // (4 * STEPS)))
        streams = np.resize(symbols, (n, -(-len(symbols) // n))).T
        state, last = np.zeros((n, UNITS), np.float32), np.full(n, END_SYMBOL)
        for at in range(0, len(streams), STEPS):
            window = streams[at:at + STEPS]
            inputs = np.concatenate([last[None], window[:-1]])
            past, steps = [], []
            for read in inputs:
                past.append(state * (read != END_SYMBOL)[:, None])  # each text starts afresh
                steps.append(self.step(read, past[-1]))
                state = steps[-1][0]
            last = window[-1]
            into = self.learn_outputs(np.concatenate([s[0] for s in steps]), window.ravel()).reshape(len(window), n, UNITS)
            self.learn_states(inputs, past, steps, into)

    def learn_outputs(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Improve the outputs; returns the gradient of the states."""
        n = len(symbols)
        error = share_errors(states @ self.p["to_class"] + self.p["class_bias"], self.class_of(symbols))
        into = error @ self.p["to_class"].T
        for c, rows in self.by_class(symbols):
            own = states[rows]
            wrong = share_errors(own @ self.p["to_word"][c] + self.p["word_bias"][c], symbols[rows] % CLASS_WORDS)
            into[rows] += wrong @ self.p["to_word"][c].T
            self.update("to_word", own.T @ wrong / n, c)
            self.update("word_bias", wrong.sum(axis=0, keepdims=True) / n, c)
        self.update("to_class", states.T @ error / n)
        self.update("class_bias", error.sum(axis=0, keepdims=True) / n)
        return into / n

    def learn_states(self, inputs: np.ndarray, past: list, steps: list, into: np.ndarray) -> None:
        """Carry the gradient of the states back through a window."""
        u = self.p["recurrent"]
        of_recurrent, of_inputs, later = np.zeros_like(u), [], 0
        for read, before, (_, reset, keep, proposal), gradient in zip(
                inputs[::-1], past[::-1], steps[::-1], into[::-1], strict=True):
            gradient = gradient + later
            of_proposal = gradient * (1 - keep) * (1 - proposal ** 2)
            of_reset_state = of_proposal @ u[:, 2 * UNITS:].T
            of_gates = np.concatenate([of_reset_state * before * reset * (1 - reset),
                                       gradient * (before - proposal) * keep * (1 - keep)], axis=1)
            later = gradient * keep + of_reset_state * reset + of_gates @ u[:, :2 * UNITS].T
            later *= (read != END_SYMBOL)[:, None]
            of_recurrent[:, :2 * UNITS] += before.T @ of_gates
            of_recurrent[:, 2 * UNITS:] += (reset * before).T @ of_proposal
            of_inputs.append(np.concatenate([of_gates, of_proposal], axis=1))
        self.update("recurrent", of_recurrent)
        symbols = inputs[::-1].ravel()
        order = np.argsort(symbols, kind="stable")
        read, first = np.unique(symbols[order], return_index=True)
        self.update("inputs", np.add.reduceat(np.concatenate(of_inputs)[order], first), read)


def train_round(docs: DataFrame, vocabulary: Vocabulary, values: np.ndarray) -> np.ndarray:
    """Train a copy of the model in each task on its documents, and average the copies by their words."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, n = Model(values.copy()), 0
        for batch in sliced(batches):
            words = batch_tokens(batch)[0]
            model.train(vocabulary.look_up(words)[0])
            n += len(words)
        if n:
            parts = [(part * n).tobytes() for part in np.array_split(model.values.astype(np.float64).ravel(), PIECES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES)), pa.array([n] * PIECES), pa.array(parts, pa.binary())],
                                             ["piece", "n", "total"])

    def add(copies: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_buffer()) for part in copies["total"])
        return pa.table({"piece": copies["piece"][:1], "n": [sum(copies["n"].to_pylist())], "total": [total.tobytes()]})

    schema = "piece long, n long, total binary"
    sums = sorted(docs.select("text").mapInArrow(train, schema).groupBy("piece").applyInArrow(add, schema).collect())
    if not sums:
        return values
    return np.concatenate([np.frombuffer(s.total) / s.n for s in sums]).astype(np.float32).reshape(values.shape)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the documents that are not held out, and give every document its log10 probability.

    Counts cover every word of the training documents, and each of these is
    read once by training with truncated backpropagation. Every text is scored
    whole, its state carried from window to window. Returns a row for each
    input row: `doc_id`, `held_out`, `n_tokens` (words and one end), `n_known`
    (those in the training documents), `train_tokens`, `base_score` (by smoothed
    word frequencies) and `score` (by the model). A null text is empty; if no
    document is left to learn from, all words are unknown.
    """
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    training = rows.where("not held_out")
    counts = store(count_words(training), "words")
    vocabulary = Vocabulary(counts)
    values = Model.initial(vocabulary).values
    part = F.pmod(F.xxhash64("text", "doc_id"), F.lit(ROUNDS))
    for k in range(ROUNDS):
        values = train_round(training.where(part == k), vocabulary, values)

    whole = np.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(values)
        for batch in sliced(batches):
            words, firsts = batch_tokens(batch)
            symbols, n = vocabulary.look_up(words)
            rare = n < 0
            own = np.where(rare, 0, np.log10(np.maximum(n, 0) + SMOOTHING))
            sums = lambda x, firsts=firsts: np.add.reduceat(x, firsts[:-1])
            # Words without a symbol have their share of the words with the same ending.
            in_ending = np.where(symbols >= TOP, own - np.log10(vocabulary.other_mass)[np.maximum(symbols - TOP, 0)], 0)
            starts = np.concatenate([[0], np.cumsum(sums(rare.astype(np.int64)))])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["held_out"], pa.array(np.diff(firsts)), pa.array(sums((n > 0).astype(np.int64))),
                pa.array(sums(own) - np.diff(firsts) * whole),
                pa.array(model.score(symbols, firsts) / np.log(10) + sums(in_ending)),
                pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(words[rare].view(np.int64)))],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    scored = store(rows.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
                                          "score double, rare array<long>").withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("log"), F.count("n").alias("known"))
    log, known = F.coalesce("log", F.lit(0.0)), F.coalesce("known", F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + known).alias("n_known"),
        F.lit(int(vocabulary.total)).cast("long").alias("train_tokens"),
        (F.col("base_score") + log).alias("base_score"), (F.col("score") + log).alias("score"))
