import itertools
import os
import random
from collections import defaultdict

from tokenizers import Tokenizer

from flightmart.llm.length_buckets import bucket_bounds, pack_by_length


PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def padding(counts, bounds):
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in counts.items())


def test_bounds_are_optimal():
    rng = random.Random(2)
    for _ in range(40):
        counts = {length: rng.randrange(1, 50) for length in rng.sample(range(1, 60), rng.randrange(1, 9))}
        for k in (1, 2, 3, 12):
            top = max(counts)
            rest = sorted(set(counts) - {top})
            best = min(padding(counts, [*c, top]) for r in range(min(k, len(rest) + 1)) for c in itertools.combinations(rest, r))
            bounds = bucket_bounds(counts, k)
            assert len(bounds) <= k and padding(counts, bounds) == best
    assert bucket_bounds({}) == []


def test_sequences_cover_every_token_within_the_budget(docs):
    rng = random.Random(4)
    sizes = [0, 1, 5000, *[rng.randrange(1, 300) for _ in range(400)]]
    # The last text has no blanks.
    texts = [None, *[" \n".join(["w"] * n) for n in sizes], "数据" * 2000]
    library = Tokenizer.from_file(PATH)
    sizes = [len(library.encode(t).ids) for t in texts[1:]]
    got = pack_by_length(docs(texts), PATH, max_tokens=256, buckets=5, batch_tokens=1000).collect()
    covered, batches = defaultdict(list), defaultdict(list)
    for r in got:
        covered[r.doc_id].append((r.start_token, r.n_tokens))
        batches[r.batch_id].append(r)
    for i, n in enumerate(sizes, 1):
        at = 0
        for start, length in sorted(covered[i]):
            assert start == at
            at += length
        assert at == n
    for rows in batches.values():
        assert len({r.padded_to for r in rows}) == 1 and all(r.n_tokens <= r.padded_to for r in rows)
        assert len(rows) * rows[0].padded_to <= 1000
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert pack_by_length(docs([]), PATH).count() == 0
