import random
from collections import defaultdict

from tableferry.llm.line_dedup import remove_boilerplate_lines
from tests.helpers import assert_rows, get_executed_plan
from tests.llm.corpus import documents, edge_case_rows, order_of, random_text

SCHEMA = "doc_id bigint, text string, source string"


def split_lines(text):
    return text.split("\n") if text else []


def content(line):
    return line.strip(" \t\v\f\r")


def brute_force(rows, min_sites, keep_first=False):
    sites = defaultdict(set)
    order_keys = defaultdict(list)
    for doc_id, text, site in rows:
        for line in filter(None, map(content, split_lines(text))):
            sites[line].add(site)
            order_keys[line].append(order_of(doc_id))

    def should_keep(line, doc_id):
        return (
            len(sites[line]) < min_sites
            or keep_first
            and min(order_keys[line]) == order_of(doc_id)
        )

    for doc_id, text, site in rows:
        kept_lines = [
            line for line in split_lines(text) if should_keep(content(line), doc_id)
        ]
        n_lines = len(split_lines(text))
        yield doc_id, text and "\n".join(kept_lines), site, n_lines, n_lines - len(
            kept_lines
        )


def test_removes_only_lines_that_reach_min_sites(spark, either_join):
    rows = [
        (n, f"own menu\n\n{random_text(n, 5)}\n Cookies! \r\n", "hot")
        for n in range(40)
    ]
    rows += [
        (50, "Cookies!\ntwo sites\nCookies!", "b"),
        (51, "two sites\ncookies!", None),
    ]
    rows += [(52, "Cookies!", None), (53, "two sites", None)]
    rows += [(*row, "odd") for row in edge_case_rows("\nCookies!\n")]
    for keep_first in (False, True):
        result = remove_boilerplate_lines(
            documents(spark, rows, SCHEMA), 4, keep_first=keep_first
        )
        assert_rows(result, brute_force(rows, 4, keep_first))
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


def test_counts_near_threshold_are_exact_with_low_precision_sketch(spark):
    rng = random.Random(1)
    lines_by_site = defaultdict(list)
    for n_sites in [*range(190, 210), 5, 900]:
        for site in rng.sample(range(1000), n_sites):
            lines_by_site[site].append(f"on {n_sites} sites")
    rows = [
        (site, "\n".join(lines), f"site{site}") for site, lines in lines_by_site.items()
    ]
    result = remove_boilerplate_lines(
        documents(spark, rows, SCHEMA), 200, sketch_bits=6
    )
    assert_rows(result, brute_force(rows, 200))


def test_long_text_is_fully_processed(spark):
    rows = [
        (1, "\n".join(f"{n}\nfooter" for n in range(100_000)), "a"),
        (2, "footer", "b"),
    ]
    assert_rows(
        remove_boilerplate_lines(documents(spark, rows, SCHEMA), 2),
        brute_force(rows, 2),
    )
