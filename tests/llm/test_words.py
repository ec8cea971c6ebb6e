"""Hashes of ranges: equal texts alike, different texts apart, patterned ones included. All texts are made up."""

import numpy as np
import pyarrow as pa

from tidewatch.llm.quality_rules import judge_documents
from tidewatch.llm.tokens import ChunkEncoder, tokenizer_json
from tidewatch.llm.words import SPACED, range_hashes, split_words


def mirrored(size: int) -> tuple[str, str]:
    """Two words in the Thue-Morse order with their letters swapped, which hash alike under every polynomial modulo 2**64."""
    order = [bin(i).count("1") % 2 for i in range(size)]
    return "".join("ab"[i] for i in order), "".join("ba"[i] for i in order)


def test_mirrored_words_differ():
    for size in (1024, 2048, 1 << 15):
        one, other = mirrored(size)
        hashes = split_words(pa.array([f"{one} {other} {one}"]), SPACED).hashes
        assert hashes[0] == hashes[2] != hashes[1]


def test_equal_ranges_hash_alike():
    codes = np.tile(np.random.default_rng(0).integers(0, 1 << 63, 997, dtype=np.uint64) * np.uint64(2), 400)
    starts = np.arange(0, len(codes) - 997, 997)
    assert len(set(range_hashes(codes, starts, starts + 500).tolist())) == 1
    assert len(set(range_hashes(codes, np.arange(997), np.arange(997) + 500).tolist())) == 997


def test_mirrored_words_keep_their_own_tokens():
    one, other = mirrored(1024)
    encoder = ChunkEncoder(tokenizer_json())
    ids, offsets = encoder.encode(pa.array([f"x {one}", f"x {other}"]))
    for i, text in enumerate((f"x {one}", f"x {other}")):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_mirrored_lines_are_no_repeats(spark):
    one, other = mirrored(1024)
    df = spark.createDataFrame([(1, f"{one}\n{other}", "h", "en"), (2, f"{one}\n{one}", "h", "en")], "doc_id long, text string, source string, lang string")
    assert {r.doc_id: r.n_dup_lines for r in judge_documents(df).collect()} == {1: 0, 2: 1}
