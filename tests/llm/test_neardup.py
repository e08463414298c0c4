from haulmetrics.llm import neardup


def plain_groups(texts):
    """The smallest id that each document hangs together with, by comparing all pairs."""
    sets, root = {}, {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        root[i] = i
    for i in texts:
        for j in texts:
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_groups_equal_comparing_all_pairs(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = neardup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 400)
    base = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(base[:i % 50] + [f"x{i}"] + base[i % 50 + 1:]) for i in range(40)}  # made up for this test
    rows = neardup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(texts)


def test_one_of_each_group_stays(docs, no_docs):
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, root) in plain_groups(texts).items() if i == root}
    assert neardup.drop_near_duplicates(no_docs).count() == 0


def test_chains_of_links_end_in_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51)], "a bigint, b bigint")
    assert {(r.node, r.root) for r in neardup.components(links).collect()} == {(i, 0) for i in range(31)} | {(50, 50), (51, 50)}
