"""Word vectors trained with negative sampling on an embedding table partitioned by word.

Training is synchronous, on a single model. Each step takes a fixed fraction of the sentences, sums their exact gradient
over all their blocks, and updates every word once. The step count and algorithm are therefore the same at any scale,
and neither the vocabulary nor the corpus has to fit on one machine. Blocks are grouped into bundles, and a word's
vectors are shuffled once per bundle, regardless of how many of its blocks contain the word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    exp,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from featurekiln.functions.arrays import l2_normalize
from featurekiln.functions.hashing import random_uniform, hash64, random_vectors
from featurekiln.functions.values import shuffle_key
from featurekiln.models import shards
from featurekiln.models.word_contexts import (
    PLACES_PER_GROUP,
    RIVALS_PER_GROUP,
    TokenSequence,
    compute_gradients,
    score_against_negatives,
)
from featurekiln.operators.frames import materialize
from featurekiln.operators.matrices import from_matrix, dot_with_rows, to_matrix
from featurekiln.operators.ordering import top_rows
from featurekiln.operators.parcels import (
    MESSAGE_SCHEMA,
    iter_chunks,
    pack,
    to_records,
    run_starts,
    settle,
    unpack,
)
from featurekiln.operators.sampling import SEED
from featurekiln.sources.runs import Run

PLACES_PER_BLOCK = WORDS_PER_SHARD = 2**15
NEGATIVES_PER_BLOCK = 1024
# The tokens of the largest bundle take 335 MB.
BUNDLE_SIZES = (2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512)
# A task holds three arrays for its words: received vectors, sorted vectors and gradient sums. 580 MB at 300 dimensions.
WORDS_PER_BUNDLE = 80_000
TOKEN_BYTES_PER_BATCH = 2**24
TOKEN_DTYPE = np.dtype([("sentence", "i8"), ("place", "i4"), ("id", "i8")])
OWN_WORDS, RIVALS = 0, 1


@dataclass(frozen=True)
class WordSettings:
    """Word2vec hyperparameters.

    Words with fewer than ``min_count`` occurrences are dropped before contexts of ``window`` words are built.
    All remaining tokens are used unless ``common_share`` is set, in which case words above that relative frequency are
    randomly subsampled in each epoch. Initial updates move a vector by about ``step_length``; the step size then
    decays.
    """

    size: int = 300
    min_count: int = 40
    window: int = 10
    negatives: int = 5
    rival_power: float = 0.75
    common_share: float | None = None
    passes: int = 4
    steps_per_pass: int = 3
    step_length: float = 1.0
    seed: int = SEED

    @property
    def sent(self) -> np.dtype:
        """The dtype of word records sent to blocks: id, relative frequency, and input and output vectors."""
        return np.dtype(
            [("id", "i8"), ("share", "f8"), ("vectors", "f4", (2, self.size))]
        )

    @property
    def held(self) -> np.dtype:
        return np.dtype([*self.sent.descr, ("squares", "f8", (2,))])

    def start(self, ids: np.ndarray, freqs: np.ndarray) -> np.ndarray:
        words = np.zeros(len(ids), self.held)
        words["id"], words["share"] = ids, freqs
        words["vectors"][:, 0] = random_vectors(
            self.seed, ids, self.size, self.step_length / math.sqrt(self.size)
        )
        return words

    def gradient(self, step: int, tokens: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return a block's gradient for its words in id order. Negatives come from the block, a corpus sample."""
        tokens, word_indices = _filter_known_tokens(tokens, words)
        if not len(tokens):
            return np.zeros((len(words), 2 * self.size), np.float32)
        freqs = words["share"][word_indices]
        rng = np.random.default_rng(hash64(self.seed, step, tokens["sentence"][0]))
        ratios = (self.common_share or 1.0) / freqs
        keep_mask = rng.random(len(tokens)) < np.sqrt(ratios) + ratios
        weights = freqs ** (self.rival_power - 1)
        shape = (math.ceil(keep_mask.sum() / PLACES_PER_GROUP), RIVALS_PER_GROUP)
        negative_samples = rng.choice(word_indices, shape, p=weights / weights.sum())
        sequence = TokenSequence.of(
            word_indices[keep_mask], tokens["sentence"][keep_mask], self.window
        )
        return np.hstack(
            compute_gradients(
                sequence,
                negative_samples,
                *words["vectors"].swapaxes(0, 1).copy(),
                self.negatives,
            )
        )

    def move(self, step: int, words: np.ndarray, grad_sums: np.ndarray) -> None:
        """Update vectors in place, scaling by each one's RMS gradient so rare and frequent words learn equally fast."""
        gradient = grad_sums.reshape(words["vectors"].shape)
        words["squares"] += np.square(gradient, dtype=np.float64).sum(axis=2)
        learning_rate = self.step_length * (
            1 - step / (self.passes * self.steps_per_pass)
        )
        words["vectors"] -= (
            gradient
            * (learning_rate / np.sqrt(words["squares"] / (step + 1) + 1e-12))[
                ..., None
            ]
        )


def _filter_known_tokens(
    tokens: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-vocabulary tokens, sorted by sentence and position, and their indices into ``words``."""
    tokens = tokens[np.lexsort((tokens["place"], tokens["sentence"]))]
    word_indices = shards.places_of(tokens["id"], words)
    return tokens[word_indices >= 0], word_indices[word_indices >= 0]


def _places(
    sentences: DataFrame, keys: Sequence[str], words_col: str, seed: int
) -> DataFrame:
    tokens = sentences.select(
        shuffle_key(seed, *keys).alias("sentence"),
        posexplode(words_col).alias("place", "word"),
    )
    return materialize(tokens.dropna())


def _bundle_count(
    vocabulary: DataFrame, n_known_tokens: int | None, n_blocks: int
) -> int:
    """Return the fewest bundles that use all cores and keep the expected distinct words per bundle within the limit."""
    cores = vocabulary.sparkSession.sparkContext.defaultParallelism
    if n_blocks <= cores or not n_known_tokens:
        return n_blocks
    count_per_block = col("occurrences") * (PLACES_PER_BLOCK / n_known_tokens)
    expected_distinct = vocabulary.agg(
        *[F.sum(1 - exp(-size * count_per_block)) for size in BUNDLE_SIZES]
    ).first()
    size = max(
        (
            size
            for size, n_words in zip(BUNDLE_SIZES, expected_distinct)
            if n_words <= WORDS_PER_BUNDLE
        ),
        default=1,
    )
    return min(n_blocks, math.ceil(n_blocks / size / cores) * cores)


def _pack_bundles(tokens: DataFrame, n_blocks: int, n_bundles: int) -> DataFrame:
    """Pack tokens into messages addressed to their bundle, with the block id in ``kind``."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, TOKEN_BYTES_PER_BATCH):
            records = to_records(
                **{name: chunk[name].to_numpy() for name in TOKEN_DTYPE.names}
            )
            yield pack(hash64(records["sentence"]) % n_blocks, records)

    blocks = tokens.select(
        "sentence", "place", xxhash64("word").alias("id")
    ).mapInArrow(to_blocks, MESSAGE_SCHEMA)
    return blocks.select(
        (col("address") % n_bundles).alias("address"),
        col("address").alias("kind"),
        "content",
    )


def _iter_blocks(bundle: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's id and tokens, deserializing one block at a time."""
    block_ids = bundle["kind"].to_numpy()
    payloads = bundle["content"]
    order = np.argsort(block_ids, kind="stable")
    for rows in np.split(order, run_starts(block_ids[order]))[1:]:
        yield int(block_ids[rows[0]]), np.frombuffer(
            b"".join(payloads[row].as_buffer() for row in rows.tolist()), TOKEN_DTYPE
        )


def _iter_indexed_blocks(
    bundle: pa.Table, words: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's id, its tokens, and the indices of its distinct words in the bundle's ``words``."""
    ids = to_records(id=words["id"])
    for block_id, tokens in _iter_blocks(bundle):
        word_indices = shards.places_of(np.unique(tokens["id"]), ids)
        yield block_id, tokens, word_indices[word_indices >= 0]


def _get_bundle_word_ids(bundle: pa.Table) -> list[np.ndarray]:
    return [
        np.concatenate([np.unique(tokens["id"]) for _, tokens in _iter_blocks(bundle)])
    ]


def _train(
    tokens: DataFrame, vocabulary: DataFrame, settings: WordSettings
) -> DataFrame:
    """Train the embeddings and return each word's ``id``, ``input_vector`` and ``output_vector``."""
    n_words, n_known_tokens = vocabulary.agg(count("*"), F.sum("occurrences")).first()
    n_blocks = max(
        1, math.ceil(tokens.count() / settings.steps_per_pass / PLACES_PER_BLOCK)
    )
    n_bundles = _bundle_count(vocabulary, n_known_tokens, n_blocks)
    n_shards = max(n_bundles, math.ceil(n_words / WORDS_PER_SHARD))

    def init_embeddings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = settings.start(
                batch[0].to_numpy(), batch[1].to_numpy() / n_known_tokens
            )
            yield pack(shards.shard_of(words["id"], n_shards), words)

    def read_shard(shard: pa.Table, _: int) -> np.ndarray:
        return unpack(shard, settings.held)[list(settings.sent.names)].astype(
            settings.sent
        )

    def sum_gradients(
        step: int, bundle: pa.Table, messages: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        words = shards.unpack_by_id(messages, settings.sent)
        grad_sums = np.zeros((len(words), 2 * settings.size), np.float32)
        for _, block, word_indices in _iter_indexed_blocks(bundle, words):
            grad_sums[word_indices] += settings.gradient(
                step, block, words.take(word_indices)
            )
        return shards.answer_in_lots(words["id"].copy(), grad_sums, n_shards)

    def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in (unpack(batch, settings.held) for batch in batches):
            inputs, outputs = map(from_matrix, words["vectors"].swapaxes(0, 1))
            yield pa.record_batch(
                {
                    "id": words["id"].copy(),
                    "input_vector": inputs,
                    "output_vector": outputs,
                }
            )

    model = vocabulary.select(xxhash64("word"), "occurrences").mapInArrow(
        init_embeddings, MESSAGE_SCHEMA
    )
    with ExitStack() as stack:
        minibatches = []
        for minibatch_id in range(settings.steps_per_pass if n_words else 0):
            minibatch = tokens.filter(
                pmod("sentence", settings.steps_per_pass) == minibatch_id
            )
            bundles = stack.enter_context(
                settle(_pack_bundles(minibatch, n_blocks, n_bundles), n_bundles)
            )
            routes = stack.enter_context(
                settle(
                    shards.routes_of(bundles.rows, _get_bundle_word_ids, n_shards),
                    n_shards,
                )
            )
            minibatches.append((bundles, routes))
        for step, (bundles, routes) in enumerate(minibatches * settings.passes):
            gradients = bundles.meet(
                shards.send(routes, model, read_shard), partial(sum_gradients, step)
            )
            update = partial(settings.move, step)
            model = shards.revise(
                model,
                gradients,
                n_shards,
                settings.held,
                ("f4", 2 * settings.size),
                update,
            )
    return model.mapInArrow(
        to_rows, "id bigint, input_vector array<float>, output_vector array<float>"
    )


@dataclass(frozen=True)
class WordModel:
    """``words`` is a materialized table of ``word``, ``occurrences``, ``input_vector`` and ``output_vector``."""

    words: DataFrame
    settings: WordSettings

    @classmethod
    def fit(
        cls,
        sentences: DataFrame,
        keys: Sequence[str],
        words_col: str,
        settings: WordSettings = WordSettings(),
    ) -> WordModel:
        """Train on sentences uniquely identified by ``keys``, with their tokens in the array column ``words_col``."""
        tokens = _places(sentences, keys, words_col, settings.seed)
        word_counts = tokens.groupBy("word").agg(count("*").alias("occurrences"))
        vocabulary = materialize(
            word_counts.filter(col("occurrences") >= settings.min_count)
        )
        embeddings = vocabulary.join(
            _train(tokens, vocabulary, settings), xxhash64("word") == col("id")
        )
        return cls(materialize(embeddings.drop("id")), settings)

    def unit_vectors(self) -> DataFrame:
        """Return the L2-normalized input vectors as ``vector``, for computing word similarity."""
        vector = l2_normalize("input_vector").cast("array<float>")
        return self.words.select("word", "occurrences", vector.alias("vector"))

    def likeliest_words(self, context: Sequence[str], k: int = 10) -> DataFrame:
        """Return the top ``k`` words by ``score`` for a context, ignoring out-of-vocabulary context words."""
        vector_by_word = dict(
            self.words.filter(col("word").isin(list(context)))
            .select("word", "input_vector")
            .collect()
        )
        if not vector_by_word:
            raise ValueError(f"None of these words has a vector: {', '.join(context)}.")
        mean = np.mean(
            [vector_by_word[word] for word in context if word in vector_by_word], axis=0
        )
        scored = self.words.select(
            "word", dot_with_rows("output_vector", [mean])[0].alias("score")
        )
        return top_rows(scored, [desc("score"), "word"], k).select(
            "place", "word", "score"
        )

    def contest(
        self, sentences: DataFrame, keys: Sequence[str], words_col: str
    ) -> DataFrame:
        """Evaluate how often the true word outscores negative samples.

        Returns one row with ``n_places``, the number of tokens with a context, and their ``win_rate``; ties count half.

        Negatives are drawn in proportion to their training frequency. Each block is scored against its own sample of
        about a thousand, in which words with an inclusion probability of 1 appear once and are weighted accordingly.
        """
        settings = self.settings
        tokens = _places(sentences, keys, words_col, self.settings.seed)
        n_words, n_known_tokens = self.words.agg(
            count("*"), F.sum("occurrences")
        ).first()
        n_blocks = max(1, math.ceil(tokens.count() / PLACES_PER_BLOCK))
        n_bundles = _bundle_count(self.words, n_known_tokens, n_blocks)
        n_shards = max(n_bundles, math.ceil(n_words / WORDS_PER_SHARD))

        def pack_embeddings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, freqs, vectors in (batch.columns for batch in batches):
                vector_pairs = (
                    to_matrix(vectors, settings.size)
                    .astype(np.float32)
                    .reshape(len(ids), 2, -1)
                )
                records = to_records(
                    id=ids.to_numpy(), share=freqs.to_numpy(), vectors=vector_pairs
                )
                yield pack(shards.shard_of(records["id"], n_shards), records)

        def get_block_ranges(
            ids: np.ndarray, freqs: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return the start and length of the block range using each word as a negative. Ranges may wrap around."""
            lengths = (
                np.minimum(freqs * NEGATIVES_PER_BLOCK, 1) * n_blocks
                + random_uniform(settings.seed, ids)
            ).astype(int)
            return (random_uniform(ids, settings.seed) * n_blocks).astype(
                int
            ) - lengths, lengths

        def sample_negatives(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, freqs in (
                (batch[0].to_numpy(), batch[1].to_numpy()) for batch in batches
            ):
                starts, lengths = get_block_ranges(ids, freqs)
                block_ids = (
                    np.repeat(starts + lengths - np.cumsum(lengths), lengths)
                    + np.arange(lengths.sum())
                ) % n_blocks
                pairs = np.unique(
                    np.repeat(np.arange(len(ids)), lengths) * n_bundles
                    + block_ids % n_bundles
                )
                yield shards.ask_for(
                    ids[pairs // n_bundles], pairs % n_bundles, n_shards, RIVALS
                )

        def score_bundle(
            bundle: pa.Table, messages: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            candidates, bundle_words = (
                shards.unpack_by_id(messages, settings.sent, kind)
                for kind in (RIVALS, OWN_WORDS)
            )
            (starts, lengths), sums = get_block_ranges(
                candidates["id"], candidates["share"]
            ), np.zeros(3)
            for block_id, block, word_indices in _iter_indexed_blocks(
                bundle, bundle_words
            ):
                negatives = candidates[(block_id - starts) % n_blocks < lengths]
                vocab = shards.by_id(
                    np.concatenate([bundle_words.take(word_indices), negatives])
                )
                known_tokens, vocab_indices = _filter_known_tokens(block, vocab)
                sequence = TokenSequence.of(
                    vocab_indices, known_tokens["sentence"].copy(), settings.window
                )
                weights = np.maximum(negatives["share"] * NEGATIVES_PER_BLOCK, 1)
                vectors = vocab["vectors"].swapaxes(0, 1)
                n_tokens, wins = score_against_negatives(
                    sequence,
                    *vectors,
                    shards.places_of(negatives["id"], vocab),
                    weights,
                )
                sums += n_tokens, wins, n_tokens * weights.sum()
            yield pa.record_batch(
                {"n_places": [int(sums[0])], "won": [sums[1]], "contested": [sums[2]]}
            )

        freq = col("occurrences") / lit(n_known_tokens)
        embeddings = self.words.select(
            xxhash64("word"),
            freq,
            concat("input_vector", "output_vector").alias("vectors"),
        )
        with settle(_pack_bundles(tokens, n_blocks, n_bundles), n_bundles) as bundles:
            negative_routes = embeddings.drop("vectors").mapInArrow(
                sample_negatives, MESSAGE_SCHEMA
            )
            with settle(
                shards.routes_of(bundles.rows, _get_bundle_word_ids, n_shards).union(
                    negative_routes
                ),
                n_shards,
            ) as routes:
                model = embeddings.mapInArrow(pack_embeddings, MESSAGE_SCHEMA)
                messages = shards.send(
                    routes, model, lambda shard, _: unpack(shard, settings.sent)
                )
                results = bundles.meet(
                    messages,
                    score_bundle,
                    "n_places bigint, won double, contested double",
                )
                agg_exprs = [
                    "zeroifnull(sum(n_places)) AS n_places",
                    "try_divide(sum(won), sum(contested)) AS win_rate",
                ]
                return materialize(results.selectExpr(agg_exprs))

    def save(self, run: Run, name: str = "word_model") -> None:
        run.save(name, self.words)
        run.save_json(f"{name}_settings", asdict(self.settings))

    @classmethod
    def load(cls, run: Run, name: str = "word_model") -> WordModel:
        return cls(run.load(name), WordSettings(**run.load_json(f"{name}_settings")))


def lookup_vectors(vectors: DataFrame, words: Sequence[str]) -> list[list[float]]:
    """Collect the vectors for a short list of words, in the given order. Raise ``ValueError`` if any is missing."""
    vector_by_word = dict(
        vectors.filter(col("word").isin(list(words))).select("word", "vector").collect()
    )
    if missing := [word for word in words if word not in vector_by_word]:
        raise ValueError(f"These words have no vector: {', '.join(missing)}.")
    return [vector_by_word[word] for word in words]
