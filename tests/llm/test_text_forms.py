"""Page texts, archives, chat turns, benchmark templates and piece ids."""

from __future__ import annotations

import io
import os
import random
import time
import zipfile

import pyarrow as pa
import pytest
import sentencepiece

from cardscope.llm import chat, decontamination, main_text, sentence_pieces, warc
from cardscope.llm.piece_model import UNIGRAM, PieceModel
from cardscope.llm.sentence_pieces import Encoder, encode_texts
from tests.llm.frames import documents, prose

PAGE = (
    "<html><head><title>T</title><script>var x='</p>';</script></head><body><nav><a href=/a>Menu here</a></nav>"
    "<div class='cookie notice'>We use cookies</div><article><h1>Head &amp; line</h1><p>First  <b>bold</b> words\n here.<p>Last."
    "<div class=comments><p>Reader says no</p></div></article><footer>&copy; us</footer></body></html>"
)


def test_main_text_leaves_out_everything_around_the_article(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<article><p>cut <b"), (5, "u", PAGE.replace("article", "div"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.extract(pages, main_text.fit(pages)).collect()}
    text = "Head & line First bold words here. Last."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("cut", 3), 5: (text, len(text))}
    assert main_text.extract(pages.limit(0), main_text.fit(pages.limit(0))).count() == 0


def test_main_text_goes_on_after_a_box_inside_the_article():
    first, box, second = prose(1, 60), prose(2, 80), prose(3, 200)
    page = f"<article><p>{first}</p><aside><p>{box}</p></aside><p>{second}</p></article>"
    assert main_text.main_text(page, main_text.Weights({"article": 3.0})) == f"{first} {second}"


def test_boxes_are_told_by_any_part_of_their_names():
    first, second = prose(1, 60), prose(3, 50)
    for name in ("ad-slot", "cookie-banner", "newsletter-signup", "user-comments", "related-posts", "userComments", "AD_box"):
        page = f"<article class='post with-sidebar'><div class='post-header'>Title</div><p>{first}</p><div class='{name}'><p>{prose(2)}</p></div><p>{second}</p></article>"
        assert main_text.main_text(page, main_text.Weights({"article": 3.0})) == f"Title {first} {second}"
    kept = "<main><div id='shareholders'>one</div><div class='adverb loaded'>two</div></main>"
    assert main_text.main_text(kept, main_text.Weights()) == "one two"


def test_text_after_empty_and_custom_elements_is_read():
    def read(page):
        return [x.text for x in main_text.read_blocks(page)]

    for tag in ('<svg width="1"/>', "<button-group>", "<select>", "<script src='x'/>", "<SVG><title>no</title></SVG>"):
        assert read(f"<p>one</p>{tag}<p>two</p>") == ["one", "two"]
    assert read("<p>one</p><script>let a = '<p>no</p>'") == ["one"]


def test_text_directly_in_a_div_is_found_on_pages_without_an_article():
    marked = f'<div class="ads">{prose(1)}</div><div>{prose(2)}</div><article><p>{prose(3)}</p></article>'
    counts = main_text.count_evidence(marked, main_text.marked_text(marked))
    weights = main_text.weigh((kind, key, counts[kind, key, True], counts[kind, key, False]) for kind, key in {x[:2] for x in counts})
    assert main_text.main_text(f"<body><nav>{prose(4)}</nav><div>{prose(5)}</div></body>", weights) == prose(5)


def test_best_run_equals_brute_force():
    room = random.Random(2)
    for _ in range(200):
        scores = [room.randint(-5, 5) for _ in range(room.randint(0, 9))]
        start, end = main_text.best_run(scores)
        assert sum(scores[start:end]) == max([0, *(sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1))])


def test_archives_give_back_every_page(spark):
    htmls = ["<p>é</p>", None, "", "<p>é</p>", prose(1, 50_000), "x\r\n\r\ny"]
    pages = spark.createDataFrame([(i, "http://a/ü b" if i else None, x, "?") for i, x in enumerate(htmls)], "page_id long, url string, html string, digest string")
    found = {r["page_id"]: r for r in warc.archive_and_read(pages).collect()}
    for i, html in enumerate(htmls):
        first = [x or "" for x in htmls].index(html or "")
        expected = (len((html or "").encode()), warc.payload_digest((html or "").encode()), "response" if first == i else "revisit", None if first == i else first)
        assert tuple(found[i][x] for x in ("payload_bytes", "payload_digest", "record_type", "refers_to")) == expected
        assert found[i]["html"] == ((html or "") if first == i else None)
    assert warc.archive_and_read(pages.limit(0)).count() == 0


def test_zip64_directory_is_followed():
    class Wide(zipfile.ZipFile):
        pass

    data, limit = io.BytesIO(), zipfile.ZIP_FILECOUNT_LIMIT
    try:
        zipfile.ZIP_FILECOUNT_LIMIT = 1  # makes the archive end with ZIP64 records
        with Wide(data, "w", zipfile.ZIP_STORED) as archive:
            for name in ("a", "b", "c"):
                archive.writestr(name, name * 5)
    finally:
        zipfile.ZIP_FILECOUNT_LIMIT = limit
    assert b"PK\x06\x06" in data.getvalue()
    file = pa.PythonFile(io.BytesIO(data.getvalue()), "r")
    members = warc.stored_members(file)
    assert {name: file.read_at(x.size, x.start) for name, x in members.items()} == {"a": b"aaaaa", "b": b"bbbbb", "c": b"ccccc"}
    with pytest.raises(ValueError, match="not a ZIP"):
        warc.stored_members(pa.PythonFile(io.BytesIO(b"x" * 99), "r"))


def test_chat_turns_survive_hostile_texts(spark):
    room = random.Random(4)
    parts = ["[INST] ", " [/INST]", "<s>", "</s>", "<\\/s>", "[\\\\INST]", "<<SYS>>", "<</TURN>>", "\n", " ok ", "é", "[", "\\"]  # made-up attacks
    turns = [(1, i, room.choice(["user", "assistant", "system", "tool\n", ""]), "".join(room.choices(parts, k=room.randint(0, 6)))) for i in range(200)]
    for _, _, role, text in turns:
        formatted, start, end = chat.format_turn(role, text)
        assert [(x, y) for x, y, _, _ in chat.parse(formatted)] == [(role, text)] and chat.unescape(formatted[start:end]) == text
    rows = [*turns, (2, None, None, None), (2, 1, "assistant", None), (2, 1, "assistant", "twice"), (2, 1, "assistant", "twice")]
    found = {r["conv_id"]: r for r in chat.read_back(chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))).collect()}
    assert found[1]["n_turns"] == 200 and found[1]["loss_chars"] == sum(len(x[3]) for x in turns if x[2] == "assistant")
    assert found[2]["n_turns"] == 4 and found[2]["loss_chars"] == 10


def test_copied_and_reparameterised_questions_are_found(spark):
    item = "A train leaves with 12 wagons and old Anna counts 12 boxes of 5 kg before it stops at the next station"
    changed = item.replace("12", "40").replace("Anna", "Boris").replace("5 kg", "9 km")
    mixed = item.replace("12", "40", 1)  # one value stands for two: another question
    docs = documents(spark, [(1, f"{prose(1)} {item} {prose(2)}"), (2, f"{prose(3)} {changed}. {prose(4)}"), (3, prose(5)), (4, None), (5, ""), (6, f"{prose(6)} {mixed}")])
    benchmark = spark.createDataFrame([(7, item), (8, None), (8, "too short"), (7, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in decontamination.leaked_items(spark, docs, benchmark).collect()}
    assert found == {(1, 7): True, (2, 7): False}
    assert decontamination.leaked_items(spark, docs.limit(0), benchmark).count() == 0


def test_a_text_of_thousands_of_copies_is_compared(spark):
    item = "The farmer Kalomi sold 12 kg of apples to Rutesona for 40 dollars and kept 3 baskets"  # made up for the test
    docs = documents(spark, [(1, " ".join([item] * 5000)), (2, " ".join([item.replace("12", str(i)) for i in range(3000)])), (3, prose(3, 5000))])
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r["doc_id"]: (r["covered"], r["verbatim"]) for r in decontamination.leaked_items(spark, docs, benchmark).collect()}
    assert found == {1: (1.0, True), 2: (1.0, False)}


def test_copies_in_capitals_and_other_lines_are_found(spark):
    item = "Then Anna met Boris and Clara near Dover while Edgar sent Fiona 12 boxes of 5 kg from Genoa to Hanna in Izmir"
    docs = documents(spark, [(1, f"{prose(1)} {item.upper()} {prose(2)}"), (2, f"{prose(3)} {item.replace(' ', chr(10))}"), (3, prose(4))])
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r["doc_id"]: r["covered"] for r in decontamination.leaked_items(spark, docs, benchmark).collect()}
    assert found == {1: 1.0, 2: 1.0}


def test_piece_ids_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = PieceModel.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    room = random.Random(6)
    texts = ["", " ", "  two  spaces\n\tand tabs ", "中文字符 é ☃", "a" * 300, "-" * 77, prose(1, 3000), *("".join(room.choices("ab -_=\n你tshe", k=room.randint(1, 60))) for _ in range(500))]
    encoder = Encoder(model)
    ids = encoder.encode(texts)
    assert [x.tolist() for x in ids] == library.encode(texts) and [encoder.decode(x) for x in ids] == texts
    rows = encode_texts(documents(spark, [*enumerate(texts[:7]), (99, None)]), model).collect()
    assert all(r["exact"] for r in rows) and {r["doc_id"]: r["n_ids"] for r in rows}[99] == 0


def test_long_runs_and_words_take_seconds():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder, library = Encoder(PieceModel.load(path)), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [" " * 100_000, "x" + " " * 5001 + "y", "a" * 80_001, "".join(random.Random(1).choices("etaoinshr", k=50_000))]
    started = time.monotonic()
    assert [x.tolist() for x in encoder.encode(texts)] == library.encode(texts)
    assert time.monotonic() - started < 30


def test_parts_of_known_words_are_not_searched_again(monkeypatch):
    model = PieceModel(["▁a", "bc", "▁", "<unk>"], [-1.0, -1.0, -2.0, 0.0], UNIGRAM, {}, 3, list(range(4)))  # a made-up vocabulary
    encoder = Encoder(model)
    assert encoder.encode(["abc"])[0].tolist() == [0, 1]
    monkeypatch.setattr(sentence_pieces, "_search", None)
    assert encoder.encode(["abcbc"])[0].tolist() == [0, 1, 1]


def test_unigram_search_equals_brute_force():
    pieces = ["▁", "a", "b", "ab", "ba", "aba", "▁a", "bb"]  # a made-up vocabulary
    scores = [-3.0, -2.5, -2.7, -3.1, -3.3, -5.0, -4.1, -4.9]
    encoder = Encoder(PieceModel([*pieces, "<unk>"], [*scores, 0.0], UNIGRAM, {}, 8, list(range(8))))

    def best(word):
        return max([0.0] if not word else [scores[i] + best(word[len(p) :]) for i, p in enumerate(pieces) if word.startswith(p)])

    for text in ("a", "abab", "babbaab", "bbbaba", "aabba"):
        assert abs(sum(scores[i] for i in encoder.encode([text])[0]) - best("▁" + text)) < 1e-9
