"""Small made-up texts for the tests, odd ones among them."""

import random
import re

WORDS = "river stone lamp Green walk über señor quiet 42 maps of the and to in a under light".split()


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".", ".\n"]) for _ in range(words)).strip()


#: Columns as in a table of documents, and one whose name an operator uses itself.
SCHEMA = "doc_id long, text string, n_chars long, fingerprint string, row string, ids int, secrets string"


def odd_documents(spark):
    texts = [prose(1, 60), prose(2, 80), prose(1, 60), None, "", "   \n ", "one", prose(3, 30000), "a\0b  c\n\n d",
             "漢字 \U0001F600 text", prose(2, 80) + " more"]
    rows = [(k, t, len(t or ""), "x", "y", 7, None) for k, t in enumerate(texts)]
    rows += [rows[1], rows[1], (None, prose(4, 50), None, None, None, None, None), (0, prose(5, 40), 1, "", "", 0, "")]
    return spark.createDataFrame(rows, SCHEMA)


def fold(text):
    """ASCII letters in lower case."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
