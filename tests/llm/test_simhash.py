import re

import xxhash

from touchline.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values, most):
    """Smallest name reachable over links, by flooding."""
    names = sorted({n for n, _ in values if n is not None})
    root = dict(zip(names, names))
    changed = True
    while changed:
        changed = False
        for n, f in values:
            for m, g in values:
                if None not in (n, m) and (f ^ g).bit_count() <= most and root[m] < root[n]:
                    root[n], changed = root[m], True
    return root


def test_against_all_pairs(documents):
    texts = documents.select("doc_id", "text").collect()
    prints = [(r.doc_id, plain_fingerprint(r.text)) for r in texts]
    root = plain_components(prints, 3)
    got = simhash.near_duplicates(documents, 3, 3).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.fingerprint % 2**64) for r in got if r.doc_id is not None) == sorted(
        (False, n, f) for n, f in prints if n is not None
    )
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == root
    assert len(set(root.values())) <= len(root) - 3


def test_every_close_pair_is_found(spark):
    base = 0x0123456789ABCDEF
    flips = [0, 1, 1 << 63, 3 << 31, 7 << 31, 1 | 1 << 40 | 1 << 63, 15, 15 << 60, (1 << 64) - 1]
    values = [(i, base ^ f) for i, f in enumerate(flips)]
    signed = [(n, f - 2**64 if f >> 63 else f) for n, f in values]
    frame = spark.createDataFrame(signed, "node bigint, fingerprint bigint")
    for most in range(6):
        for segments in (1, 2, 3, 4):
            if most // segments > 1:
                continue
            got = {tuple(sorted((r.a, r.b))) for r in simhash.close_fingerprints(frame, most, segments).collect()}
            assert got == {(n, m) for n, f in values for m, g in values if n < m and (f ^ g).bit_count() <= most}


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(f"w{i % 50}" for i in range(1000))
    whole = simhash.fingerprint(text, 3)
    monkeypatch.setattr(simhash, "CHUNK_WORDS", 7)
    assert simhash.fingerprint(text, 3) == whole
    assert whole % 2**64 == plain_fingerprint(text)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
