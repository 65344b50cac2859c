"""URL verdicts compared with the same model computed in plain Python; names split by trying every way."""

import math
import random
from collections import Counter
from itertools import product

from prosopo.llm.urls import ALLOW, BLOCK, Rule, judge_urls, segment_names, split_name

RULES = [Rule(ALLOW, "com", "/"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/"), Rule(BLOCK, "net", "/es/")]
PAGES = "page_id long, url string, html string, score string"


def test_names_are_split_at_the_likeliest_places():
    rng = random.Random(1)
    counts = {"news": 50, "new": 80, "sport": 20, "ports": 5, "port": 30, "s": 9, "blog": 40, "my": 60}
    total = sum(counts.values())

    def price(word):
        return math.log(counts[word] / total) if word in counts else -math.log(10) * len(word) - math.log(total)
    for _ in range(40):
        name = "".join(rng.choices([*counts, "x", "qq"], k=3))[:11]
        best = max((sum(map(price, words)) for words in (
            "".join(c + "|" * cut for c, cut in zip(name, (*cuts, 0))).split("|") for cuts in product((0, 1), repeat=len(name) - 1))))
        got = split_name(name, counts, total)
        assert "".join(got) == name and math.isclose(sum(map(price, got)), best)
    assert split_name("newsports", counts, total) == ["new", "sport", "s"] or split_name("newsports", counts, total) == ["news", "ports"]


def test_segments_use_only_known_frequencies(spark):
    names = spark.createDataFrame([("mynews",), ("mynews",), ("",), ("zz",)], "name string")
    counts = spark.createDataFrame([("my", 5), ("news", 7), ("other", 100)], "word string, n long")
    assert {r.name: r.words for r in segment_names(names, counts).collect()} == {"mynews": ["my", "news"], "zz": ["zz"]}
    assert {r.name: r.words for r in segment_names(names, counts.limit(0)).collect()} == {"mynews": ["mynews"], "zz": ["zz"]}


def test_rules(spark):
    urls = ["http://A.com/x", "https://m.example.com/en/1?q#f", "http://www.example.com/en/2", "http://example.com/de/3", "http://x.net/es/",
            "http://acom/", "http://a.com", "http://notexample.com/en/4", None, "no scheme", "x://y?://z.com/q", "http://a.com:80/x"]
    got = judge_urls(spark.createDataFrame([(i, u, None, "") for i, u in enumerate(urls)], PAGES), RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == [
        ("a.com", "/x", "com/"), ("m.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/2", "www.example.com/en/"),
        ("example.com", "/de/3", "com/"), ("x.net", "/es/", "net/es/"), ("acom", "/", None), ("a.com", "", None),
        ("notexample.com", "/en/4", "com/"), ("", "", None), ("", "", None), ("y", "", None), ("a.com:80", "/x", None)]
    assert [r.verdict for r in got[:5]] == [ALLOW, BLOCK, ALLOW, ALLOW, BLOCK]


def test_verdicts_equal_the_model_by_hand(spark):
    rng = random.Random(2)
    words = ["news", "casino", "spiel", "garten", "wiki"]

    def url():
        name, kind = rng.choice(words) + rng.choice(words), rng.choice(["com", "net", "org"])
        return f"http://{name}.{kind}/{rng.choice(['es', 'de', 'en'])}/{rng.choice(words)}/{rng.randint(1, 99)}"
    urls = [url() for _ in range(300)]
    pages = spark.createDataFrame([(i, u, f"<p class='x'>{' '.join(words)}</p><script>var newscasino</script>", "") for i, u in enumerate(urls)], PAGES)
    got = {r.page_id: r for r in judge_urls(pages.repartition(7), RULES).collect()}
    assert len(got) == 300

    def tokens(u):
        host, *path = u.removeprefix("http://").split("/")
        name = host.split(".")[0]
        first = next(w for w in words if name.startswith(w) and name[len(w):] in words)
        return [first, name[len(first):], *["/" + p for p in path if not p.isdigit()]]
    seen, size = {ALLOW: Counter(), BLOCK: Counter()}, Counter()
    for i, u in enumerate(urls):
        if got[i].rule:
            size[got[i].verdict] += 1
            seen[got[i].verdict].update(tokens(u))
    places = len(seen[ALLOW] | seen[BLOCK]) + 1
    judged = [i for i in got if not got[i].rule]
    assert {got[i].verdict for i in judged} == {ALLOW, BLOCK}
    for i in judged:
        score = {v: math.log(size[v]) + sum(math.log((seen[v][t] + 1) / (seen[v].total() + places)) for t in tokens(urls[i])) for v in seen}
        assert math.isclose(got[i].score, score[BLOCK] - score[ALLOW], abs_tol=1e-6)
        assert got[i].verdict == (BLOCK if got[i].score > 0 else ALLOW)


def test_nothing_to_judge(spark):
    assert judge_urls(spark.createDataFrame([], PAGES), RULES).isEmpty()
