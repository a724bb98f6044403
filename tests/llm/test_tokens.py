"""Word-end BPE against its library, token alignment against brute force, and source divergence against SQL."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardscope.llm import bytetext
from cardscope.llm.source_divergence import SOURCE_DIVERGENCE, _terms, source_divergence
from cardscope.llm.token_alignment import ByteLevelTokens, PieceTokens, align, compare_tokens
from cardscope.llm.word_bpe import WordBpe, WordEncoder, digest_encodings, encode_texts
from tests.llm.frames import documents, prose

#: Made-up texts with odd white space, control strings of tokenizers, and characters that change when lower-cased.
ODD = ["", " ", "a\x1cb \x1c--x", "Ünï <|endoftext|>x<|startoftext|> </s>", "it's 'sword \"'s they'll", "ΑΣ İstanbul", "é ́x", "x\x85y 1234 ⅷ ٣", "中文字😀é▁</w> w>", "-" * 700]


def odd_texts(count: int) -> list[str]:
    room = random.Random(3)
    return ODD + ["".join(room.choices("ab -_=\n你tshe'sİΣ́\xa0\x1f<|>!?19 ", k=room.randint(1, 60))) for _ in range(count)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_word_ids_and_decoded_texts_equal_the_library(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library, model = Tokenizer.from_file(path), WordBpe.load(path)
    texts = [*odd_texts(1000), prose(1, 3000)]
    expected = [library.encode(x, add_special_tokens=False).ids for x in texts]
    encoder = WordEncoder(model)
    assert [x.tolist() for x in encoder.encode(texts)] == expected
    docs = documents(spark, [*enumerate(texts), (0, ""), (-1, None)])
    found = {r["doc_id"]: r for r in encode_texts(docs, model).collect()}
    digests = {r["doc_id"]: r for r in digest_encodings(docs, model).collect()}
    for i, ids in [*enumerate(expected), (-1, [])]:
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (found[i]["ids"], found[i]["decoded"]) == (ids, decoded)
        hashes = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), decoded.encode())]
        assert [digests[i][x] for x in ("n_tokens", "ids_sha256", "decoded_sha256")] == [len(ids), *hashes]
    assert encode_texts(docs.limit(0), model).count() == 0


def test_bytes_that_no_token_joins_always_end_a_token():
    model = WordBpe.load(tokenizer_file("word_bpe_49k.json"))
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    end, apart = 256, [(a, b) for a, b in zip(*np.nonzero(~model.inside[:256, :256]), strict=True) if 33 <= a < 127 and 33 <= b < 127][:200]
    assert apart and not model.inside[end:].any()
    single = sorted(x for x in library.get_vocab() if len(x) == 1)
    for a, b in apart:
        tokens = library.model.tokenize(single[a] + single[b] + "x")
        assert 1 in [x.offsets[0] for x in tokens]


@pytest.fixture(scope="module")
def sides() -> tuple[ByteLevelTokens, PieceTokens]:
    contents = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(tokenizer_file(name), "rb") as file:
            contents.append(file.read())
    return ByteLevelTokens(contents[0]), PieceTokens(contents[1])


def aligned_by_brute_force(text: str, sides) -> tuple[tuple, Counter]:
    """Counts and groups of a text, and its overlapping pairs, comparing every token with every other."""
    spans = []
    for side, own in zip(sides, (" " + text, text), strict=True):
        data = side.data.to_pylist()
        ids = side.encode([own])[0] if text else []
        if b"".join(data[i] for i in ids) != (" " + text).encode():
            return (0, 0, 0, 0, ""), Counter()
        ends = [*accumulate(len(data[i]) for i in ids)]
        spans.append(list(zip([0, *ends], ends, ids, strict=False)))
    cuts = sorted({x for _, x, _ in spans[0]} & {x for _, x, _ in spans[1]})
    groups = ["|".join(",".join(str(i) for _, end, i in side if low < end <= high) for side in spans) for low, high in zip([0, *cuts], cuts, strict=False)]
    links = Counter((i, j) for a, b, i in spans[0] for c, d, j in spans[1] if a < d and c < b)
    return (len(spans[0]), len(spans[1]), len(groups), links.total(), ";".join(groups)), links


def test_alignment_equals_brute_force(spark, sides):
    texts = odd_texts(200)
    expected = [aligned_by_brute_force(x, sides) for x in texts]
    counts, pairs = align(texts, *sides)
    assert [tuple(x.values()) for x in counts.to_pylist()] == [x for x, _ in expected]
    found = defaultdict(Counter)
    for row in pairs.to_pylist():
        found[row["document"]][row["first"], row["second"]] = row["count_all"]
    assert [found[i] for i in range(len(texts))] == [x for _, x in expected]

    corpus = sum((x for _, x in expected), Counter())
    highest = Counter()
    for (_, second), count in corpus.items():
        highest[second] = max(highest[second], count)
    rows = compare_tokens(documents(spark, [*enumerate(texts), (-1, None)]), *sides).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        whole, links = expected[row["doc_id"]] if row["doc_id"] >= 0 else expected[0]
        digest = hashlib.sha256(whole[4].encode()).hexdigest() if whole[4] else ""
        sums = sum(n * corpus[pair] for pair, n in links.items()), sum(n for pair, n in links.items() if corpus[pair] == highest[pair[1]])
        assert tuple(row)[1:] == (*whole[:4], digest, sums[1], sums[0])
    assert compare_tokens(documents(spark, []), *sides).count() == 0


def test_long_white_space_is_encoded_as_by_the_library(sides):
    for text in (" " * 1_200_000, "x" + "\n" * 5000 + "y"):
        assert sides[0].encode([text])[0] == sides[0].plain.encode(text, add_special_tokens=False).ids


def test_terms_are_found_without_hashing_their_bytes(monkeypatch):
    monkeypatch.setattr(bytetext, "_CODES", None)
    found = _terms(bytetext.flatten(pa.array(["Ab, ab c", None, "c"])))
    assert found.to_pydict() == {"text": [0, 0, 0, 2], "term": ["ab", "ab", "c", "c"]}


def test_source_divergence_equals_sql(spark):
    room = random.Random(8)
    common = prose(1, 90).split()
    rows = [(i, " ".join(room.choices(common[: 30 + 10 * (i % 4)], k=40)) + " É é don't A1b", room.choice(["aa", None]), f"s{i % 4}") for i in range(300)]
    rows += [(1, None, "aa", "bare"), (2, "", "zz", None), (3, "x", "zz", "one"), (3, "x", "zz", "one"), (4, prose(5, 30_000), "aa", "s1")]
    docs = spark.createDataFrame([(*x, "?", 1) for x in rows], "doc_id long, text string, lang string, source string, term string, count int")
    found = sorted(map(tuple, source_divergence(docs).collect()))
    database = duckdb.connect().register("documents", docs.toArrow())
    assert found == sorted(database.execute(SOURCE_DIVERGENCE).fetchall()) and {x[2] for x in found} == {"pair", "term"}
    assert source_divergence(docs.limit(0)).count() == 0
