"""Made-up documents with repeats, odd characters and empty texts, and plain helpers to check results."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words(text):
    return WORD.findall(text or "")


def make_documents(seed=3, count=120):
    rng = random.Random(seed)

    def text(n):
        return "".join(rng.choice(["a", "bb", "the", "Of", "éà", "x,", "漢字", "end."]) + rng.choice([" ", " ", "  ", "\n", "\t "])
                       for _ in range(n))

    pool = [text(rng.choice([5, 20, 24, 40, 90])) for _ in range(12)]
    docs = [(i, "".join(rng.choice([*pool, text(9)]) for _ in range(rng.choice([0, 1, 2, 4])))) for i in range(count)]
    docs += [(200, None), (201, ""), (202, "  \n"), (203, "one"), (204, "one two"), (7, docs[7][1]), (None, docs[3][1])]
    rng.shuffle(docs)
    return docs
