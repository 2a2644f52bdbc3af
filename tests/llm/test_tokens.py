"""Tests for BPE and the token store, using the tokenizers library as the reference."""

import hashlib
import json
import random
import time
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from featurekiln.llm import jobs, token_store
from featurekiln.llm.addressable_codes import (
    TokenFile,
    optimal_chunk_widths,
    encode_file,
)
from featurekiln.llm.bpe import ByteBpe, MergeTable, decode_ids, encode_texts
from featurekiln.llm.pieces import pack_ids, tokenizer_path
from featurekiln.llm.token_store import (
    read_manifest,
    read_token_store,
    lookup_tokens,
    write_token_store,
)
from tests.comparison import (
    assert_same_rows,
    load_table,
    get_physical_plan,
    collect_rows,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, create_df

FRAGMENTS = st.sampled_from(
    [*" \n\t\r.,'!aZs1é\xa0 \x85…", "  ", "the", "'ll", "<|endoftext|>"]
) | st.text(max_size=3)


def read_tokenizer_spec(name: str) -> str:
    return Path(tokenizer_path(name).removeprefix("file://")).read_text()


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_spec(jobs.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def word_library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_spec(jobs.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def own() -> ByteBpe:
    return ByteBpe(json.loads(read_tokenizer_spec(jobs.BYTE_TOKENIZER)))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=8))
def test_encoding_matches_reference_and_round_trips(own, library, texts):
    packed_ids = own.encode(pa.array(texts))
    assert packed_ids.to_pylist() == [
        pack_ids(encode_text(library, text)) for text in texts
    ]
    assert own.decode(packed_ids).to_pylist() == texts


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_bpe_on_two_letter_alphabet(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 8:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    backtracking_bpe = MergeTable(vocabulary, merges)
    reference_bpe = models.BPE(vocabulary, merges)
    for _ in range(200):
        word = "".join(rng.choices("ab", k=rng.randrange(30)))
        assert backtracking_bpe.encode(word) == [
            token.id for token in reference_bpe.tokenize(word)
        ]


def test_encodes_very_long_word_in_linear_time(own, library):
    word = "".join(random.Random(0).choices("abeht", k=300_000))
    start_time = time.process_time()
    packed_ids = own.encode(pa.array([word]))
    assert time.process_time() - start_time < 20
    assert packed_ids[0].as_py() == pack_ids(encode_text(library, word))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(json.loads(read_tokenizer_spec(jobs.WORD_TOKENIZER)))


def test_edge_case_rows_round_trip_through_encoding(cramped, own, library):
    docs_df = create_df(
        cramped,
        [(1, text, "mine") for text in EDGE_CASE_TEXTS * 2],
        "doc_id bigint, text string, token_ids string",
    )
    expected = [
        (1, text, pack_ids(encode_text(library, text)), text or "")
        for text in EDGE_CASE_TEXTS
    ] * 2
    assert_same_rows(decode_ids(encode_texts(docs_df, own), own), expected)
    assert encode_texts(documents(cramped, []), own, decode_again=True).collect() == []


def test_decoding_arbitrary_ids_matches_reference(spark, own, library):
    rng = random.Random(1)
    sequences = [
        rng.choices([*range(256), 50256, 262, 8582], k=length) for length in range(60)
    ]
    packed_df = create_df(
        spark, [(pack_ids(ids),) for ids in sequences] + [(None,)], "token_ids binary"
    )
    expected = [
        (pack_ids(ids), library.decode(ids, skip_special_tokens=False))
        for ids in sequences
    ]
    assert_same_rows(decode_ids(packed_df, own), [*expected, (None, "")])


def test_bpe_job_matches_reference(spark, small_dir, library):
    expected = []
    for doc in load_table(small_dir, "documents").itertuples():
        ids = encode_text(library, doc.text)
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (pack_ids(ids), doc.text.encode())
        ]
        expected.append((doc.doc_id, len(ids), *digests))
    result_df = jobs.bpe_round_trip(spark, small_dir)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("count", [0, 1, 7, 8, 511, 512, 513, 20_000])
@pytest.mark.parametrize("bits", [1, 9, 16, 32])
def test_token_file_supports_random_access(count, bits):
    rng = np.random.default_rng(count)
    ids = (rng.integers(0, 2**bits, count) >> rng.integers(0, bits, count)).astype(
        np.uint32
    )
    file = TokenFile(
        encode_file(pa.array([None, -3]), ids, np.array([0, count // 2, count]))
    )
    positions = rng.permutation(count)
    assert np.array_equal(file.all_ids(), ids) and np.array_equal(
        file.ids_at(positions), ids[positions]
    )
    assert (file.keys.to_pylist(), list(file.borders)) == (
        [None, -3],
        [0, count // 2, count],
    )
    with pytest.raises(IndexError):
        file.ids_at([count])


def test_skewed_ids_use_multiple_levels_and_truncated_file_is_rejected():
    ids = np.minimum(np.random.default_rng(0).zipf(1.5, 50_000), 60_000).astype(
        np.uint32
    )
    data = encode_file(pa.array([1]), ids, np.array([0, len(ids)]))
    assert len(optimal_chunk_widths(ids)) > 2 and len(data) < len(ids)
    with pytest.raises(ValueError, match="cut off"):
        TokenFile(data[:-100])


def test_store_supports_sequential_and_random_access_with_edge_case_rows(
    cramped, output_dir, word_library
):
    rows = [
        (None, "no key"),
        *[(3 * i - 9, text) for i, text in enumerate(EDGE_CASE_TEXTS)],
        *[(99, "twice")] * 2,
    ]
    docs_df = create_df(
        cramped,
        [(*row, "mine") for row in rows[::-1]],
        "doc_id bigint, text string, key string",
    )
    write_token_store(
        docs_df,
        output_dir,
        tokenizer_path(jobs.WORD_TOKENIZER),
        end_id=1,
        tokens_per_file=20,
    )
    Path(output_dir, "files", "left-by-a-lost-task.dac").write_bytes(b"made-up rubbish")

    sequences = [[*encode_text(word_library, text), 1] for _, text in rows]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (key, offset, pack_ids(ids))
        for (key, _), offset, ids in zip(rows, offsets, sequences)
    ]
    assert_same_rows(read_token_store(cramped, output_dir), expected)
    assert read_manifest(cramped, output_dir).count() > 3

    token_stream = [token for ids in sequences for token in ids]
    valid_positions = [*range(300), 5, len(token_stream) - 1]
    positions_df = create_df(
        cramped,
        [(position,) for position in [*valid_positions, None, -1, len(token_stream)]],
        "position bigint",
    )
    assert_same_rows(
        lookup_tokens(positions_df, output_dir),
        [(position, token_stream[position]) for position in valid_positions],
    )


def test_store_round_trips_and_exports_on_hadoop_only_filesystem(
    spark, viewfs, output_dir, word_library
):
    texts = ["one text", None, "and a second one"]
    store_dir = f"{viewfs}/store"
    write_token_store(
        documents(spark, texts),
        store_dir,
        tokenizer_path(jobs.WORD_TOKENIZER),
        end_id=1,
    )
    sequences = [[*encode_text(word_library, text), 1] for text in texts]
    token_stream = [token for ids in sequences for token in ids]
    assert_same_rows(
        read_token_store(spark, store_dir).drop("start"),
        list(enumerate(map(pack_ids, sequences))),
    )
    assert_same_rows(
        lookup_tokens(spark.range(99), store_dir, "id"), list(enumerate(token_stream))
    )
    assert lookup_tokens(spark.range(0), store_dir, "id").collect() == []

    assert (
        token_store.export_token_files(spark, store_dir, output_dir)
        == read_manifest(spark, store_dir).count()
    )
    exported_files = [
        token_store.open_token_file(str(path))
        for path in sorted(Path(output_dir).glob("*.dac"))
    ]
    assert [
        token for file in exported_files for token in file.ids_at(np.arange(len(file)))
    ] == token_stream


def test_tokenizer_with_multiword_tokens_receives_unsplit_texts(
    spark, tmp_path, output_dir
):
    line_tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "two words": 5}, unk_token="?")
    )
    line_tokenizer.pre_tokenizer = pre_tokenizers.Split("\n", "removed")
    line_tokenizer.save(str(tmp_path / "lines.json"))
    write_token_store(
        documents(spark, ["two words\nothers"]),
        output_dir,
        str(tmp_path / "lines.json"),
        end_id=9,
    )
    assert collect_rows(read_token_store(spark, output_dir)) == [
        (0, 0, pack_ids([5, 0, 9]))
    ]


def test_empty_table_produces_empty_store(spark, output_dir):
    write_token_store(
        documents(spark, []), output_dir, tokenizer_path(jobs.WORD_TOKENIZER), end_id=1
    )
    assert read_token_store(spark, output_dir).collect() == []


def test_token_files_job_matches_reference(spark, small_dir, word_library):
    expected, offset = [], 0
    for doc in load_table(small_dir, "documents").sort_values("doc_id").itertuples():
        ids = [*encode_text(word_library, doc.text), 1]
        expected.append((doc.doc_id, offset, len(ids), zlib.crc32(pack_ids(ids))))
        offset += len(ids)
    assert_same_rows(jobs.token_files(spark, small_dir), expected)
