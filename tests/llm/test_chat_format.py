"""Formatted conversations: read back unchanged, with the loss on the assistant's texts alone. All turns are made up."""

import hashlib
import os

import numpy as np

from tidewatch.llm import chat_format
from tidewatch.llm.tokens import tokenizer_json

ROWS = [
    (1, 0, "user", "Hello  "), (1, 1, "assistant", " \n two  spaces\n\n"), (1, 2, "assistant", ""), (1, 3, "assistant", "é漢字👩‍👩‍👧 end <"),
    (1, 4, "user", "|text|> more"),
    (2, None, "assistant", "first"), (2, 0, None, None), (2, 0, "assistant", None), (2, 5, "user", "b"), (2, 5, "user", "a"), (2, 5, "user", "a"),
    (3, 0, "assistant", "<|endoftext|><|turn|>user<|text|> <\\|text|> <\\\\| </s>[INST]"), (3, 1, "assi<|turn|>stant", "<|"),
    (4, 0, "assistant", "long  text " * 5000), (5, 0, None, ""),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    out = {}
    for conversation in {r[0] for r in rows}:
        turns = sorted((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conversation)
        loss = "".join(t for _, _, role, t in turns if role == "assistant")
        out[conversation] = (len(turns), sha("".join(f"{role}\n{t}\n" for _, _, role, t in turns)), len(loss), sha(loss))
    return out


def audited(df):
    definition = tokenizer_json("byte_bpe_50k.json")
    rows = chat_format.audit(chat_format.format_conversations(df, definition), definition).collect()
    return {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in rows}


def test_conversations_read_back_unchanged(spark):
    df = spark.createDataFrame([(*r, "x") for r in ROWS], SCHEMA + ", ids string")
    assert audited(df) == expected(ROWS)


def test_long_conversations_are_cut_between_turns(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(chat_format, "PART_CHARS", 40)
    batch = pa.RecordBatch.from_pylist([{"conv_id": 7, "role": "user", "text": "a" * 30}] * 5 + [{"conv_id": 8, "role": "user", "text": "b"}])
    samples = list(chat_format._samples(iter([batch])))
    assert [(s.conversation, s.part) for s in samples] == [(7, 0), (7, 1), (7, 2), (7, 3), (7, 4), (8, 0)]
    turns = [t for s in samples[:5] for t in chat_format.read_turns("".join(s.pieces))]
    assert turns == [("user", "a" * 30)] * 5


def test_masked_tokens_cover_exactly_the_texts():
    tokenizer = chat_format.chat_tokenizer(tokenizer_json("byte_bpe_50k.json"))
    sample = chat_format._Sample(1, 0)
    for _, _, role, text in ROWS[:5]:
        sample.add(role, text)
    encoded = tokenizer.encode("".join(sample.pieces), add_special_tokens=False)
    mask = chat_format.loss_mask(np.array(encoded.offsets), np.array(sample.answers))
    direct = [any(a < end and b > first for first, end in sample.answers if first < end) for a, b in encoded.offsets]
    assert mask.tolist() == direct
    assert chat_format.read_answers(tokenizer, np.array(encoded.ids), mask) == [r[3] for r in ROWS[:5] if r[2] == "assistant" and r[3]]


def test_no_conversations(spark):
    assert audited(spark.createDataFrame([], SCHEMA)) == {}


def test_given_conversations(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "conversations.parquet"))
    assert audited(df) == expected([tuple(r) for r in df.select("conv_id", "turn", "role", "text").collect()])
