import random

from meteoflow.llm import url_filter
from meteoflow.llm.components import connected_components
from meteoflow.llm.queries import URL_RULES


def test_components_equal_brute_force(spark):
    draw = random.Random(4)
    edges = [(draw.randrange(60), draw.randrange(60)) for _ in range(45)] + [(k, k + 1) for k in range(100, 130)] + [(5, None), (1, 1)]
    label = {node: node for edge in edges if None not in edge and edge[0] != edge[1] for node in edge}
    for _ in label:
        for a, b in edges:
            if a in label and b in label and a != b:
                label[a] = label[b] = min(label[a], label[b])
    found = connected_components(spark.createDataFrame(edges, "left long, right long"))
    assert {row.node: row.component for row in found.collect()} == label and found.count() == len(label)


def test_rules_and_aliases(spark):
    # Made-up pages; the third and fourth name the first two as their canonical address.
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "https://A.example.com/en/1?x#y", ""),
        (2, "http://ok.org/fine", ""),
        (3, "http://copy.org/1", link.format("https://a.example.com/en/1")),
        (4, "http://www.copy.org/2.html", link.format("http://ok.org/fine")),
        (5, "http://b.www.example.com/en/1", link.format("https://a.example.com/en/1")),
        (6, None, None),
        (7, "no address", "x"),
        (8, "http://x.net/fr/?a://b", ""),
        (9, "http://examplexcom/en/", ""),
        (10, "http://copy.org/10", link.format("http://www.example.com/en/10")),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    judged = url_filter.judge_pages(frame, url_filter.alias_links(frame), URL_RULES)
    assert {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in judged.collect()} == {
        1: ("a.example.com", "/en/1", "example.com/en/", "block"),
        2: ("ok.org", "/fine", None, "allow"),
        3: ("copy.org", "/1", None, "block"),
        4: ("www.copy.org", "/2.html", None, "allow"),
        5: ("b.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("x.net", "/fr/", "net/fr/", "block"),
        9: ("examplexcom", "/en/", None, "allow"),
        10: ("copy.org", "/10", None, "allow"),
    }


def test_verdicts_of_random_links_equal_brute_force(spark):
    draw = random.Random(9)
    # Made-up hosts: some under rules, some not. No two of them differ in www., .html or a last slash only.
    hosts = ["a.example.com/en/", "www.example.com/en/", "one.org/", "two.org/", "b.net/es/", "c.net/", "d.com/"]
    pages = [f"{draw.choice(hosts)}{k}" for k in range(120)]
    targets = [draw.choice([None, draw.choice(pages), f"{draw.choice(hosts)}x{k}"]) for k in range(120)]
    html = [target and f'<link href="https://{target}" rel="canonical">' for target in targets]
    frame = spark.createDataFrame([(k, f"http://{page}?q", body) for k, (page, body) in enumerate(zip(pages, html))], "page_id long, url string, html string")

    def ruled(page):
        host, path = page.split("/", 1)
        fits = [(len(h + p), v) for v, h, p in URL_RULES if f".{host}".endswith(f".{h}") and f"/{path}".startswith(p)]
        return max(fits)[1] if fits else None

    group = {page: {page} for page in [*pages, *filter(None, targets)]}
    for page, target in zip(pages, targets):
        if target:
            joined = group[page] | group[target]
            group.update(dict.fromkeys(joined, joined))
    expected = [ruled(page) or ("block" if "block" in map(ruled, group[page]) else "allow") for page in pages]
    judged = url_filter.judge_pages(frame.union(frame.where("page_id = 3")), url_filter.alias_links(frame), URL_RULES).orderBy("page_id").collect()
    assert [row.verdict for row in judged] == [*expected[:4], *expected[3:]] and {"block", "allow"} == set(expected)
    assert url_filter.judge_pages(frame.limit(0), url_filter.alias_links(frame.limit(0)), URL_RULES).count() == 0
