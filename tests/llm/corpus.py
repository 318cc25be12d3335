"""Small made-up corpus with odd rows, and plain definitions to test against."""

import hashlib
import random
import re

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANK_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Columns that clash with names the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, row string, `hit` string"


def lower(text):
    return (text or "").translate(str.maketrans(UPPER, LOWER))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def sentence(rng, n, words=400):
    return " ".join(f"{rng.choice('bcdfgl')}{rng.choice('aeiou')}{rng.randrange(words)}" for _ in range(n))


def texts():
    """(doc_id, text): plain, near and exact copies, shared lines and passages, odd texts."""
    rng = random.Random(5)
    plain = [sentence(rng, rng.randrange(5, 120)) for _ in range(60)]
    footer, passage = "Read more HERE. ", sentence(rng, 70)
    result = [t + "\n" + footer * (i % 3 > 0) for i, t in enumerate(plain)]
    base = sentence(rng, 90).split()
    for i in range(25):  # near copies of growing distance
        changed = list(base)
        for j in range(i // 4):
            changed[rng.randrange(90)] = f"x{i}y{j}"
        result.append(" ".join(changed))
    result += [plain[0], plain[0], plain[1] + " " + passage, passage + " " + plain[2], "Zz " * 3000]
    result += [None, None, "", " ", "\n\n", "a", "a b", "A B", "a b c d", "\x00a\x1cb", "É é  x", "z" * 200_000, sentence(rng, 20_000)]
    rows = list(enumerate(result))
    return rows + [rows[3], rows[70], (None, "no id at all here"), (None, plain[4])]


def frame(spark, rows=None):
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, None, "s", len(t or ""), 1, "r", None) for i, t in rows], SCHEMA).repartition(3)
