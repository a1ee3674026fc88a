"""Operators that compare documents with each other, against brute force. All texts are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import xxhash

from eventfold.llm import chat_tree, components, mixing, polytope, repeats, simhash
from eventfold.llm.words import word_count


def _groups(n, linked):
    """The smallest member of each one's group, by repeated relabelling."""
    label = list(range(n))
    pairs = [(i, j) for i in range(n) for j in range(i) if linked(i, j)]
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            low = min(label[i], label[j])
            if (label[i], label[j]) != (low, low):
                label[i], label[j], changed = low, low, True
    return label


def test_components_of_long_paths_and_stars(spark):
    random.seed(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    random.shuffle(links)
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 140)}, 201: 200}
    assert components.components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def _fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark, documents):
    random.seed(2)
    base = [[random.choice("abcdefghijkl") * random.randint(1, 3) for _ in range(150)] for _ in range(12)]
    texts = [None, "", "Ä b C", "one two"]
    for words in base:
        for edits in range(8):
            copy = list(words)
            for _ in range(edits // 2):
                copy[random.randrange(150)] = "new"
            texts.append(" ".join(copy).upper() if edits % 2 else "\t".join(copy))
    prints = [_fingerprint(t) for t in texts]
    want = _groups(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    got = simhash.simhash_groups(documents([(i, t, None) for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [int(r.fingerprint, 16) for r in got] == prints
    assert [r.component_id for r in got] == want


def test_split_trie_nodes_find_the_same_links(spark):
    random.seed(3)
    codes = set()
    for _ in range(40):
        code = random.getrandbits(44)  # equal first bits: one large node
        codes |= {code} | {code ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) for _ in range(5)}
    codes = sorted(c - (c >> 63 << 64) for c in codes)
    want = _groups(len(codes), lambda i, j: ((codes[i] ^ codes[j]) & (2**64 - 1)).bit_count() <= 3)
    table = spark.createDataFrame([(c,) for c in codes], "fp long")
    for limit in (10, 1000):
        root = {r.node: r.root for r in components.components(simhash.near_links(table, 3, limit), "a", "b").collect()}
        assert [root.get(c, c) for c in codes] == [codes[w] for w in want]


def test_vector_groups_equal_brute_force(spark):
    random = np.random.default_rng(4)
    centers = random.normal(size=(20, 24))
    rows = [(i, (centers[i % 20] + random.normal(size=24) * 0.08 * (i % 3)).tolist(), i % 2) for i in range(400)]
    rows += [(400 + i, rows[0][1], 0) for i in range(5)]
    odd = [(500, None, 0), (501, [0.0] * 24, 0), (502, [float("nan")] * 24, 0), (503, rows[0][1], None), (504, [None] + [1.0] * 23, 0), (505, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in polytope.vector_groups(table).collect()}
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    assert sum(got[i].n_links for i in range(405)) >= 0.95 * near.sum()
    assert all(got[i].n_links <= near[i].sum() for i in range(405))
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(500, 506))


def test_repeated_passages_equal_brute_force(spark, documents):
    random.seed(5)
    passages = [[random.choice("abcdefg") + str(random.randrange(50)) for _ in range(random.randint(8, 40))] for _ in range(6)]
    texts = [None, "", "short", "e " * 30, "e " * 25]
    for _ in range(60):
        parts = [random.choice(passages) if random.random() < 0.5 else [str(random.random()) for _ in range(random.randint(1, 15))] for _ in range(5)]
        texts.append(" ".join(w for p in parts for w in p))
    words = [(t or "").split() for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 9):
            first.setdefault(tuple(w[k:k + 10]), i)
    docs = documents([(i, t, None) for i, t in enumerate(texts)])
    for chunk in (7, 1000):
        got = repeats.remove_repeats(docs, window=10, chunk_documents=chunk).orderBy("doc_id").collect()
        for i, (w, row) in enumerate(zip(words, got)):
            gone = {j for k in range(len(w) - 9) if first[tuple(w[k:k + 10])] < i for j in range(k, k + 10)}
            assert (row.n_words, row.n_removed, row.kept) == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))


def test_passages_of_repeated_ids_are_removed(spark, documents):
    shared = " ".join(f"w{i}" for i in range(12))
    for later in (5, None):
        docs = documents([(later, f"{shared} x", None), (3, shared, None), (later, f"{shared} y", None)]).coalesce(1)
        got = repeats.remove_repeats(docs, window=10).collect()
        assert sorted((r.doc_id or 5, r.kept) for r in got) == [(3, shared), (5, "x"), (5, "y")]


def test_mix_meets_its_targets(spark, documents):
    random.seed(6)
    rows = [(i, "w " * random.randint(0, 30), random.choice(["a", "a", "a", "b", None, "é"])) for i in range(500)] + [(900, None, "only empty")]
    sized = documents(rows).withColumn("size", word_count("text"))
    mixed = mixing.mix(sized, mixing.cycled_weights(sized, (3, 1, 2))).select("doc_id", "source", "size", "source_size", "target", "taken").collect()
    taken, target, size = defaultdict(int), {}, {}
    for r in mixed:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
        assert 0 <= r.taken <= 2 * r.size
    # The same shares by clamping one source after another.
    weights, capped = dict(zip(["a", "b", "only empty", "é", None], [3, 1, 2, 3, 1])), {}
    while True:
        level = (1.5 * sum(size.values()) - sum(capped.values())) / sum(w for s, w in weights.items() if s not in capped)
        over = {s: 2 * size[s] for s, w in weights.items() if s not in capped and level * w > 2 * size[s]}
        if not over:
            break
        capped |= over
    for source, weight in weights.items():
        assert abs(target[source] - capped.get(source, level * weight)) < 1e-6
        assert abs(taken[source] - target[source]) <= 1
    again = mixing.mix(sized, mixing.cycled_weights(sized, (3, 1, 2))).select("doc_id", "taken").collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in mixed}
    copies = mixing.repeated_texts(mixing.mix(sized, mixing.cycled_weights(sized, (3, 1, 2)))).select(word_count("text").alias("n")).groupBy().sum("n").first()[0]
    assert copies == sum(taken.values())
    assert mixing.mix(sized.filter("false"), mixing.cycled_weights(sized, (3, 1, 2))).count() == 0


def test_conversations_survive_the_prefix_tree(spark):
    control = "</s>[INST] ok [/INST] <|end|> <\\|end|> <\\\\s>"
    rows = [(c, t, "assistant" if t % 2 else "user", f"turn {t} {control if c % 5 == 0 else ''} {c if t > c % 4 else ''}") for c in range(30) for t in range(4)]
    rows += [(50, 0, None, None), (50, 0, "user", ""), (51, None, "assistant", "same\nlines"), (51, None, "assistant", "same\nlines")]
    forest = chat_tree.build_forest(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat_tree.read_back(forest).collect()}
    whole = defaultdict(list)
    for conv, _, role, text in rows:
        whole[conv].append((role or "", text or ""))
    for conv, turns in whole.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars, got[conv].loss_sha256) == (len(turns), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    nodes = forest.nodes.orderBy("tree", "start").collect()
    assert len(nodes) == len({(r.tree, r.node) for r in nodes}) < len(rows)
    for before, node in zip(nodes, nodes[1:]):
        assert node.start == (before.end if before.tree == node.tree else 0)
    for node in nodes:
        assert node.position == sum(a.end - a.start for a in node.attends) and len(node.attends) == node.depth
