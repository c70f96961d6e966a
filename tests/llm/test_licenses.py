"""License scans against comparing every block with every template."""

import re

from granary.llm.license_texts import PHRASES, TEMPLATES
from granary.llm.licenses import CONTAINMENT, find_licenses
from texts import SCHEMA, fold, odd_documents, prose

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _texts():
    """Made-up documents around license passages, whole, changed or cut."""
    mit, gpl = TEMPLATES["mit"], TEMPLATES["gpl"]
    words = mit.split()
    return ["\n# ".join(re.findall(".{1,40}(?: |$)", mit)), prose(1, 70) + " " + gpl + " " + prose(2, 300),
            " ".join(words[:len(words) * 6 // 10]), " ".join(w for k, w in enumerate(words) if k % 12), " ".join(words[::-1]),
            "Under the MIT License. Mit-license, MIT LICENSE MIT license; the Apache\nLicense and a General Public License",
            " ".join(TEMPLATES.values()), prose(3, 500) + TEMPLATES["apache"], "permission granted " * 200]


def test_every_matching_block(spark):
    docs = odd_documents(spark).union(spark.createDataFrame([(100 + k, t, 0, "", "", 0, "") for k, t in
                                                            enumerate(_texts())], SCHEMA))
    sets = {label: set(WORD.findall(fold(t))) for label, t in TEMPLATES.items()}
    step = max(len(WORD.findall(fold(t))) for t in TEMPLATES.values())
    some = 0
    for row in find_licenses(docs).collect():
        words = WORD.findall(fold(row.text))
        assert row.n_words == len(words)
        blocks = [(label, s, len(words[s:s + 2 * step]), len(own & set(words[s:s + 2 * step])) / len(own))
                  for s in range(0, max(1, len(words) - step), step) for label, own in sets.items()]
        assert sorted(map(tuple, row.blocks)) == sorted(b for b in blocks if b[3] >= CONTAINMENT)
        named = [(label, s, len(p.split())) for p, label in PHRASES.items()
                 for s in range(len(words)) if words[s:s + len(p.split())] == p.split()]
        assert sorted(map(tuple, row.phrases)) == sorted(named)
        some += len(row.blocks)
    assert some > 10


def test_no_documents(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
