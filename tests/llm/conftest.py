import random

import pytest

LONG = 3_000


@pytest.fixture(scope="session")
def corpus(spark):
    """Texts made up for the tests: prose, copies, near copies, shared passages, and odd rows.

    The extra columns have names that the operators use inside.
    """
    pick = random.Random(5)
    vocabulary = ["".join(pick.choice("abcdefghijklmnoprstuvwxyz") for _ in range(pick.randint(2, 9))) for _ in range(600)]
    prose = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    passage = prose(70)
    rows = [prose(pick.randint(3, 300)) for _ in range(40)]
    rows += [rows[4]] * 5 + [rows[5].upper(), rows[5] + "\n\n"]
    for edits in (1, 2, 4, 8, 30):
        words = rows[0].split() + prose(200).split() if edits == 1 else words
        changed = list(words)
        for _ in range(edits):
            changed[pick.randrange(len(changed))] = "changed"
        rows.append(" ".join(changed))
    rows += [f"{prose(9)} {passage}\t{prose(20)}" for _ in range(6)] + [passage, passage + " " + passage]
    rows += [None, "", "  \n ", "word", "two words", "Ünï    çödé 漢字\n\n x  ", "x<|endoftext|>y", "a" * 5_000, prose(LONG)]
    data = [(i, text, "en", f"path{i % 3}", "row", 1, None) for i, text in enumerate(rows)]
    pick.shuffle(data)
    return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, id string, size int, row string").repartition(3)


@pytest.fixture(scope="session")
def texts(corpus):
    return {r.doc_id: r.text or "" for r in corpus.collect()}
