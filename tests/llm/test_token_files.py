import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from postmask.llm.common import tokenizer_folder
from postmask.llm.token_files import Encoder, read_token_files, token_index, write_token_files


def plain(file, texts):
    t = Tokenizer.from_file(file)
    t.encode_special_tokens = True
    return [x.ids for x in t.encode_batch(texts, add_special_tokens=False)]


def odd_texts(n):
    rng = random.Random(1)
    parts = ["a", " ", "  ", "\n", "\t", "b's", "é", "1", ".", "\u00a0", "\u3000", "\x1c", "\x85", "<|endoftext|>", "漢", "Word,", " word", "!?"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(n)]


def test_pieces_encode_like_whole_texts():
    file = os.path.join(tokenizer_folder(), "byte_bpe_50k.json")
    texts, encoder = odd_texts(20_000), Encoder(file)
    for _ in range(2):
        assert [np.frombuffer(x, np.uint32).tolist() for x in encoder(texts)] == plain(file, texts)


def test_files_read_back(spark, tmp_path):
    file, path = os.path.join(tokenizer_folder(), "byte_bpe_50k.json"), str(tmp_path / "ids")
    texts = dict(zip(random.Random(2).sample(range(-50, 5000), 300), [None, "", *odd_texts(297), "long text " * 30_000], strict=True))
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, ids int").repartition(6)
    write_token_files(docs, path, file)
    ids = {k: [*x, 2] for k, x in zip(texts, plain(file, [t or "" for t in texts.values()]), strict=True)}
    assert {r.doc_id: r.ids for r in read_token_files(spark, path).collect()} == ids
    expected, start = {}, 0
    for k in sorted(ids):
        expected[k] = (start, len(ids[k]), zlib.crc32(np.array(ids[k], "<u4").tobytes()))
        start += len(ids[k])
    assert {r.doc_id: tuple(r[1:]) for r in token_index(spark, path).collect()} == expected
    write_token_files(docs.limit(0), path + "-empty", file)
    assert token_index(spark, path + "-empty").collect() == []


def test_new_pieces_are_encoded_together():
    file = os.path.join(tokenizer_folder(), "byte_bpe_50k.json")
    encoder, alone, merged = Encoder(file), [], []
    encode, merge = encoder._plain, encoder._merged
    encoder._plain = lambda pieces: alone.extend(pieces) or encode(pieces)
    encoder._merged = lambda words: merged.extend(words) or merge(words)
    # Made-up words that no vocabulary holds.
    texts = ["so zelquor, so zelquor.", "and zelquor! zelquor\nzelquor", "zelquor?! zelquor's (zelquor) 漢字, 漢字"]
    assert [np.frombuffer(x, np.uint32).tolist() for t in texts for x in encoder([t])] == plain(file, texts)
    assert merged.count(" zelquor") == 1
    assert sorted(alone) == ["!", ",", ".", "?!"]
