import random

from pyspark.sql import functions as F

from feedlake.llm.language import fit_languages, identify

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "un", "ge", "ß"], "cc": ["é", "eau", "ou", "lo"]}


def corpus(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        word = lambda: "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))
        yield i, " ".join(word() for _ in range(rng.choice([4, 50, 400]))), lang


def test_held_out_languages(documents):
    model = fit_languages(documents([*corpus(900, 1), (None, "x", "dd"), (7, None, "dd"), (8, "x", None)], "lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    rows = list(corpus(300, 2))
    odd = [(1000, None, ""), (1001, "", ""), (1002, " 12 !\n", ""), (1003, "é", "")]
    found = documents([*rows, *odd], "lang string").select("doc_id", identify(F.col("text"), model).alias("x")).collect()
    by_id = {r.doc_id: r.x for r in found}
    assert sum(by_id[i].lang == lang for i, _, lang in rows) >= 295
    assert all(0 <= x.score <= 1 for x in by_id.values())
    assert [by_id[i].lang for i in (1000, 1001, 1002)] == ["und"] * 3
    assert by_id[1003].lang in model.languages


def test_nothing_to_learn_from(documents):
    model = fit_languages(documents([], "lang string"))
    assert documents([(1, "abc")]).select(identify(F.col("text"), model).alias("x")).first().x.lang == "und"
