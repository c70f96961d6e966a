"""Token ids, counts, packing and storage against the tokenizer libraries."""

import itertools
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from granary.llm import huffman
from granary.llm.packing import assign, pack_sequences
from granary.llm.token_files import read_token_files, write_token_files
from granary.llm.tokens import Encoder, read_tokenizer
from granary.llm.unigram import Counter, count_tokens, read_vocabulary
from texts import SCHEMA, odd_documents, prose

ODD = ["", " ", "a  b", "a   b ", " x", "x ", "\n\n a", "a\n\n\nb", "don't, we'll.\nThe x", "tab\tx \t y", "ΟΔΟΣ ΟΔ",
       "a\x1fb c", "<|endoftext|> x<|endoftext|>.", "1,2. ² x²,", "a\r\nb c\r\n d", " , .", "日本語,テキスト. 中文", "a\n \nb",
       "zero\0 \0in text", prose(9, 400)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    encoder = Encoder(read_tokenizer(name))
    for _ in range(2):  # the second time from memory
        ids, sizes = encoder.encode(ODD)
        for text, got in zip(ODD, np.split(ids, np.cumsum(sizes)[:-1])):
            assert got.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_unigram_counts_with_ties():
    rng = random.Random(5)
    for _ in range(40):
        pieces = {"".join(rng.choice("ab▁") for _ in range(rng.randrange(1, 5))) for _ in range(12)}
        vocabulary = [("<unk>", 0.0)] + [(p, -float(rng.randrange(1, 4))) for p in sorted(pieces)]
        tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=False))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
        counter = Counter(tuple(vocabulary))
        for _ in range(20):
            text = "".join(rng.choice("aabbc ") for _ in range(rng.randrange(14)))
            assert counter.text(text) == len(tokenizer.encode(text).ids), (text, vocabulary)


def test_unigram_counts_of_documents(spark):
    vocabulary = read_vocabulary()
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    docs = odd_documents(spark)
    rows = count_tokens(docs, vocabulary).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)


def test_assignment_fills_sequences():
    lengths = np.random.default_rng(2).integers(1, 900, 200)
    pieces = assign(lengths, capacity=512)
    filled, seen = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset in pieces:
        filled[sequence].append((offset, length))
        seen[doc].append((start, length))
    for parts, total in [(seen[d], n) for d, n in enumerate(lengths)]:
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
        assert end == total
    ends = [sum(n for _, n in parts) for parts in filled.values()]
    assert all(n <= 512 and n & (n - 1) == 0 for n in ends)
    assert sum(n == 512 for n in ends) == lengths.sum() // 512


def test_balance():
    """One long document and many short ones: the short ones go together."""
    pieces = assign(np.array([400] + [40] * 10), capacity=400, width=10)
    assert len({s for d, _, _, s, _ in pieces if d == 0}) == 1


def test_packing_of_documents(spark):
    definition = read_tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    docs = odd_documents(spark)
    rows = pack_sequences(docs, definition, group_tokens=5000).collect()
    want = sorted(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2] for r in docs.collect()
                  if r.doc_id in (3, 4, 6, 7))
    pieces = defaultdict(dict)
    for r in rows:
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
    got = sorted([i for _, part in sorted(pieces[d].items()) for i in part] for d in (3, 4, 6, 7))
    assert got == want
    assert pack_sequences(spark.createDataFrame([], SCHEMA), definition).count() == 0


def test_code_lengths_are_best():
    counts = np.array([0, 1, 1, 2, 4, 8, 16, 32])
    free = huffman.code_lengths(counts)
    assert free.tolist() == [0, 6, 6, 5, 4, 3, 2, 1]
    limited = huffman.code_lengths(counts, 4)
    assert limited.max() == 4 and sum(2.0 ** -limited[limited > 0]) <= 1
    possible = (x for x in itertools.product(range(1, 5), repeat=7) if sum(2.0 ** -n for n in x) <= 1)
    assert (counts * limited).sum() == min(np.dot(counts[1:], x) for x in possible)
    assert huffman.code_lengths(np.array([0, 5])).tolist() == [0, 1]


def test_bits_round_trip():
    rng = np.random.default_rng(0)
    for size in (0, 1, 255, 256, 257, 20000):
        ids = np.minimum(rng.zipf(1.2, size), 40000)
        lengths = huffman.code_lengths(np.bincount(ids, minlength=40001))
        bits, offsets = huffman.encode(ids, huffman.canonical_codes(lengths), lengths)
        assert (huffman.decode(bits, offsets, size, huffman.decoding_table(lengths)) == ids).all()


def test_many_symbols():
    rng = np.random.default_rng(1)
    ids = np.append(np.arange(70_000), np.minimum(rng.zipf(1.3, 50_000), 69_999))
    lengths = huffman.code_lengths(np.bincount(ids), huffman.limit_for(70_000))
    assert 16 < lengths.max() <= 18
    bits, offsets = huffman.encode(ids, huffman.canonical_codes(lengths), lengths)
    assert (huffman.decode(bits, offsets, len(ids), huffman.decoding_table(lengths)) == ids).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_little_memory_gives_the_same_ids(monkeypatch, name):
    monkeypatch.setattr(Encoder, "CHARACTERS", 2000)
    encoder = Encoder(read_tokenizer(name))
    rng = random.Random(8)
    words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(1, 9))) for _ in range(2000)]
    for k in range(12):
        texts = [" ".join(words[min(int(rng.paretovariate(0.4)), 1999)] + rng.choice(["", "", ",", ".\nThe", "é"])
                          for _ in range(200)) for _ in range(3)] + ["漢字" * 90, "x" * 200 + " and " + words[k]]
        ids, sizes = encoder.encode(texts)
        for text, got in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
            assert got.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert not any(len(w) > 130 for w in encoder.words.slots)


def test_token_files(spark):
    definition = read_tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(definition)
    docs = odd_documents(spark)
    path = write_token_files(docs, tempfile.mkdtemp() + "/files", definition)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda k: (k is not None, k))
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    want = sorted(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2] for r in docs.collect())
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows) == want
    empty = write_token_files(spark.createDataFrame([], SCHEMA), tempfile.mkdtemp() + "/files", definition)
    assert read_token_files(spark, empty).count() == 0
