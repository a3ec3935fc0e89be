"""Token files of small texts made up for the test, against the tokenizers library itself."""

import glob
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgerspark.llm.token_files import read_tokens, with_checksums, write_tokens

DOCS = "doc_id bigint, text string, part int, tokens string"
WORDS = ["Hello", "don't", "ΣΑΣ", "café", "x1,2", "<|endoftext|>", "　", "\x1c", " y", "ﬁ", "12", "'s", "e", "́", "\n", "\t",
         "end.", "end'.", "(end).", "a.b,", "s's!?", "é.", "<|endoftext|>."]


def texts():
    rng = random.Random(5)
    rows = [(i, rng.choice([" ", "  ", "\r\n"]).join(rng.choices(WORDS, k=rng.randrange(40)))) for i in range(200)]
    rng.shuffle(rows)
    return rows + [(300, None), (301, ""), (302, " \n "), (303, "long word " * 50_000), (7, "same id"), (304, "last")]


@pytest.mark.parametrize("name,word_wise", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_files_hold_the_ids_of_every_text(spark, tmp_path, name, word_wise):
    file, path = os.path.join(os.environ["TOKENIZER_DIR"], name), str(tmp_path / "tokens")
    rows = texts()
    frame = spark.createDataFrame([(*r, 1, "x") for r in [*rows, (None, "no id")]], DOCS)
    write_tokens(frame.repartition(4), file, path, word_wise=word_wise)
    tokenizer, start, want = Tokenizer.from_file(file), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    got = read_tokens(spark, path).orderBy("start").collect()
    assert [tuple(r) for r in got] == want
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in with_checksums(read_tokens(spark, path)).collect()}
    assert sums == {(d, s): zlib.crc32(np.array(ids, "<u4").tobytes()) for d, s, _, ids in want}

    for part in glob.glob(f"{path}/*.parquet"):
        group = pq.read_metadata(part).row_group(0)
        columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
        assert all(c.has_offset_index for c in columns.values()) and columns["doc_id"].has_column_index
        assert "DELTA_BINARY_PACKED" in columns["offset"].encodings
        assert any("DICTIONARY" in e for e in columns["tokens.list.element"].encodings)


def test_lengths_are_read_without_tokens(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_tokens(spark.createDataFrame([], DOCS), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    assert read_tokens(spark, path).count() == 0
    plan = read_tokens(spark, path).where("doc_id = 3").select("n_tokens")._jdf.queryExecution().toString()
    scans = [line for line in plan.split("== Physical Plan ==")[1].splitlines() if "FileScan" in line]
    assert scans and not any("tokens:array" in s.split("ReadSchema")[1] for s in scans)
    assert any("EqualTo(doc_id,3)" in s for s in scans)
