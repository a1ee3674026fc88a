"""Operators on single texts, against plain versions of what they compute. All texts are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventfold.llm import decontaminate, html_text, line_quality, personal_data, token_counts

ODD_TEXTS = [None, "", " \n\t", "a", "word " * 3000, "\n\n\n", "don't  stop!!!'s 12é34 日本語 ՘ <|endoftext|> tail ", "x" * 5000]


def test_token_counts_equal_the_tokenizer(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    random.seed(3)
    texts = ODD_TEXTS + ["".join(random.choices("ab 'sé1!\n\t世 ", k=60)) for _ in range(300)]
    got = token_counts.count_tokens(documents([(i, t, None) for i, t in enumerate(texts)]), path, limit=100).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(path)
    want = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r.n_tokens for r in got] == want
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in got] == [n > 100 for n in want]


def test_settled_characters_split_alike():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for code in range(1, 0x1F650):
        char = chr(code)
        if 0xD800 <= code < 0xE000 or token_counts.UNSETTLED.search(char):
            continue
        text = f"x{char}{char} {char}1"
        assert [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)] == token_counts.PRE_TOKEN.findall(text)


def _base_spans(text):
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match.group())

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, valid) in patterns.items() for m in re.finditer(pattern, text) if valid(m)]


def test_base_spans_equal_the_plain_patterns():
    random.seed(5)
    for _ in range(30_000):
        text = "".join(random.choices("a.@-+1 5(9)%_2", k=random.randint(1, 40)))
        assert list(personal_data.base_spans(text)) == _base_spans(text)


def test_personal_spans_are_learned_and_masked(spark, documents):
    secret = 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'
    rows = [(i, f"text {i} with {secret} and a@b.example", None) for i in range(40)] + [(100 + i, "released 2021-03-04, page 1234567", None) for i in range(40)]
    rows += [(200 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    found = personal_data.personal_spans(personal_data.with_spans(documents(rows)))
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in found.select("doc_id", "spans").collect()}
    assert kinds[0] == ["email", "secret"] and kinds[100] == [] and all(kinds[200 + i] == [] for i in range(len(ODD_TEXTS)))
    texts = {r.doc_id: r.text for r in personal_data.mask(found).select("doc_id", "text").collect()}
    assert texts[1] == 'text 1 with token = "<SECRET>" and <EMAIL>' and texts[200] is None and texts[100] == rows[40][1]


def test_long_secrets_are_found_whole():
    random.seed(13)
    secret = "".join(random.choices("abcdefXYZ0123456789_-", k=5000))  # made up for the test
    for value in (secret, f"{secret}x4111111111111111x{secret}"):
        text = f'api_key = "{value}" end'
        spans = personal_data.find_spans(text)
        assert ("secret", 11, 11 + len(value)) in [(s["kind"], s["start"], s["end"]) for s in spans]
        assert personal_data._masked(text, spans) == 'api_key = "<SECRET>" end'


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just text", "just text"), ("<nav>only a menu</nav>", ""), ("<script>var a = '<p>no</p>'</script>", ""),
    ("<p class=ad>buy<p>keep &amp; read<br>on", "keep & read on"),
    ("<body><nav><a>Home</a></nav><article><h1>T</h1><p>One  two</p><p>.</p><section class='comments'><p>nice, a long reader comment</p></section>"
     "</article><footer>f</footer>", "T\n\nOne two\n\n."),
    ("<div id=menu><a>Home</a></div><div id=content><h1>Title</h1><div><p>A long first paragraph of text.<p>A second one.<ul><li>a<li>b</ul></div></div>"
     "<div class='cookie-notice'>We use cookies</div>", "Title\n\nA long first paragraph of text.\n\nA second one.\n\na\n\nb"),
    ("<html><head><title>T</title><meta name=a><noscript><p>no</p></noscript><h1>Head</h1><p>One two", "Head\n\nOne two"),
    # Everything in an article stays but for what is declared to be something else as a whole.
    ("<article><h2 id=related-work>Related work</h2><p>One.</p><section id=search-algorithms><p>Two.</p></section>"
     "<section class=widget-theory><p>Three.</p></section><div class=share-buttons>Share</div><p>If <math><mi>x</mi><mo>=</mo><mn>1</mn></math>, so."
     "<p><a href=a>A paragraph that is a link</a></p><div class='related'>More for you</div></article>",
     "Related work\n\nOne.\n\nTwo.\n\nThree.\n\nIf x=1, so.\n\nA paragraph that is a link\n\nMore for you"),
    ("<div><p>" + "A long paragraph of the text. " * 9 + "</p><p><a href=a>See this page</a></div><ol>" + "<li>step" * 200 + "</ol>",
     "\n\n".join([("A long paragraph of the text. " * 9).strip(), "See this page"] + ["step"] * 200)),
    ("<div class=x><ul><li><a>Home</a><li><a>About</a></ul></div><div><h1>Title</h1><p>" + "Words of the text. " * 9 + "</p></div>",
     "Title\n\n" + ("Words of the text. " * 9).strip()),
    ("<head><title>T</title>\n<img src=a>one <b>two</b>", "one two"), ("<head><title>T</title>\nplain <b>text</b>", "plain text"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_smoothed_ratios_choose_the_content():
    page = html_text.PageLines()
    page.feed("<article><p>first text</p></article><article><p>second text</p></article>")
    page.close()
    assert html_text.content_lines(page, np.array([9.0, 1.0])) == [True, False]
    assert html_text.content_lines(page, np.array([1.0, 9.0])) == [False, True]


def test_leaks_equal_a_search_of_all_items(spark, documents):
    random.seed(7)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(random.choices(words, k=random.randint(2, 30)))) for i in range(80)]
    index = decontaminate.ItemIndex([(i, text, "") for i, text in items])
    for threshold in (0.05, 0.2, 0.5, 0.9):
        for _ in range(50):
            terms = set(index.term_places(random.choices(words, k=80) + random.choice(items)[1].split()).tolist()) - {len(index.terms)}
            scores = np.zeros(len(index.ids))
            for term in terms:
                scores[index.postings[term].items] += index.postings[term].weights
            assert {i for i, _ in index.search(sorted(terms), threshold)} == set(np.flatnonzero(scores >= threshold))
    table = spark.createDataFrame([*items, (900, None), (901, ""), (902, "one")], "item_id long, text string")
    long = " ".join(random.choices("abcdefgh", k=2000))
    docs = documents([(1, f"{long} {items[5][1].upper()}, {long}", None), (2, long, None), (3, None, None), (4, "", None)])
    for shard in (7, 20_000):
        found = decontaminate.find_leaks(docs, decontaminate.split_items(table), shard_items=shard, leaks_col="found").select("doc_id", "found").collect()
        assert {r.doc_id: {x.item_id for x in r.found} for r in found} == {1: {5}, 2: set(), 3: set(), 4: set()}


def test_short_items_are_found(spark, documents):
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in range(1, 15)]
    docs = documents([(n, f"some words before {text.upper()}, and some after", None) for n, text in items] + [(99, "some words before and after", None)])
    found = decontaminate.find_leaks(docs, decontaminate.split_items(spark.createDataFrame(items, "item_id long, text string")), leaks_col="found")
    assert {r.doc_id: [x.item_id for x in r.found] for r in found.select("doc_id", "found").collect()} == {**{n: [n] for n, _ in items}, 99: []}
    index = decontaminate.ItemIndex([(1, "What is the capital city of France?", "Paris"), (2, "How much is six times seven?", "42")])
    for text, leaked in [("What is the capital city of France? Answer: Paris.", [1]), ("What is the capital city of France? Rome.", []),
                         ("How much is six times seven? 42", [2]), ("Paris 42", [])]:
        assert [x["item_id"] for x in index.leaks(text, 0.6, 0.5)] == leaked
    assert [x["item_id"] for x in decontaminate.ItemIndex([(3, None, "Paris")]).leaks("in paris", 0.6, 0.5)] == [3]


def test_quality_separates_held_out_documents(spark, documents):
    random.seed(11)
    vowels = ["ba", "re", "ti", "mo", "lu", "ne"]

    def line(junk):
        words = ["".join(random.choices(vowels, k=random.randint(1, 4))) for _ in range(random.randint(3, 15))]
        return " ".join(w.upper() + "!!" for w in words) if junk else " ".join(words) + "."

    rows = [(i, "\n".join(line(i % 3 == 0) for _ in range(random.randint(1, 8))), None) for i in range(400)]
    docs = documents(rows + [(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)])
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in line_quality.score(docs, line_quality.train(docs, labels)).select("doc_id", "score").collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 != 0) for i in range(200, 400)]) > 0.98
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(rows) + len(ODD_TEXTS)
    untrained = line_quality.score(docs, line_quality.train(docs, labels.filter("false"))).select("score").distinct().collect()
    assert all(abs(r.score - 0.5) < 1e-9 for r in untrained)


def test_forward_backward_equals_all_labelings():
    from itertools import product
    odds, keep = np.array([0.3, -1.0, 2.0, 0.5]), 0.7
    chance, _, total = line_quality.forward_backward(odds, keep, np.array([3, 1]))
    weights = {y: np.exp(sum(o * v for o, v in zip(odds, y)) + keep * sum(a == b for a, b in zip(y, y[1:]))) for y in product((0, 1), repeat=3)}
    assert np.isclose(total[0], np.log(sum(weights.values())))
    for k in range(3):
        assert np.isclose(chance[k], sum(w for y, w in weights.items() if y[k]) / sum(weights.values()))
