"""Physical plan checks that catch performance regressions small datasets would not reveal."""

import pytest

from shelflink.operators import inventory
from shelflink.operators.authorities import link_headings
from shelflink.operators.lookup import build_authority_links
from shelflink.plans import catalog, enhancement, exports, harvests, matching, quality
from shelflink.sinks.deliveries import enhance_batch
from shelflink.sources.archives import parse_archives
from shelflink.sources.tables import Tables
from shelflink.storage.bucketed import materialize_bucketed
from tests.support import made_up
from tests.support.dataset import sample_folder
from tests.support.results import get_executed_plan


@pytest.fixture(scope="module", params=["made-up", "sf0.1"])
def folder(request, spark, tmp_path_factory):
    if request.param != "made-up":
        return str(sample_folder(request.param))
    return made_up.write_tables(
        tmp_path_factory.mktemp("plans"), **made_up.generate_tables(seed=0)
    )


@pytest.mark.parametrize(
    "job",
    [
        catalog.normalize_records,
        enhancement.strip_resolver_links,
        harvests.derive_link_fields,
        matching.records_with_authority,
        quality.validate_standard_numbers,
    ],
)
def test_per_record_jobs_avoid_shuffles_and_python_udfs(like_a_cluster, folder, job):
    plan = get_executed_plan(job(like_a_cluster, folder))
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "Arrow"))


def test_enhancement_avoids_python_udfs_and_forced_broadcasts(like_a_cluster, folder):
    plan = get_executed_plan(enhancement.enhance_records(like_a_cluster, folder))
    assert not any(
        keyword in plan
        for keyword in (
            "Python",
            "Arrow",
            "Broadcast",
            "Cartesian",
            "Single",
            "RoundRobin",
        )
    )
    # One shuffle for the records, and one to co-partition their matches for the join.
    assert plan.count("Exchange hashpartitioning(bib_id") == 2


def test_tables_that_scale_with_records_are_not_broadcast_even_when_small(
    spark, folder
):
    tables = Tables(spark, folder)
    with_holdings_df = inventory.attach_holdings(
        inventory.with_set_names(
            link_headings(tables.records, tables.authorities), tables.holdings
        ),
        inventory.group_holdings_by_record(tables.holdings, tables.records),
    )
    plan = get_executed_plan(
        with_holdings_df.select("set_names", "n_linked", "n_holdings")
    )
    assert plan.count("SortMergeJoin [bib_id") == 3
    # The three joins share one shuffle of the records.
    assert plan.count("Exchange hashpartitioning(bib_id") == 4


def test_publishing_filters_first_and_normalizes_once(like_a_cluster, folder):
    tables = Tables(like_a_cluster, folder)
    plan = get_executed_plan(
        inventory.normalize_publishable(tables.records, tables.holdings, tables.rules)
    )
    above_join, _, below_join = plan.partition("LeftSemi")
    assert "lambdafunction" in above_join and "lambdafunction" not in below_join
    assert plan.count("FileScan") == 2 and "RoundRobin" not in plan


def test_enhance_batch_does_not_shuffle_or_sort_bucketed_links(like_a_cluster, folder):
    tables = Tables(like_a_cluster, folder)
    links_df = materialize_bucketed(
        build_authority_links(tables.lookup, tables.link_sources), "lc_id"
    )
    plan = get_executed_plan(
        enhance_batch(parse_archives(tables.export_archives).stored().items, links_df)
    )
    from_join_to_scan, is_bucketed, _ = plan.partition("LeftSemi")[2].partition(
        "Bucketed: true"
    )
    assert is_bucketed and not any(
        keyword in from_join_to_scan for keyword in ("Exchange", "Sort")
    )
    assert len(links_df.inputFiles()) <= 32 and not like_a_cluster.catalog.listTables()


def test_select_publishable_prunes_datafields_and_pushes_down_filter(
    like_a_cluster, folder
):
    plan = get_executed_plan(catalog.select_publishable(like_a_cluster, folder))
    assert "datafields" not in plan and "PushedFilters: [In(kind" in plan


@pytest.mark.parametrize(
    "job", [exports.record_counts, harvests.harvest_audit, harvests.read_oai_records]
)
def test_documents_are_decoded_once(like_a_cluster, folder, job):
    plan = get_executed_plan(job(like_a_cluster, folder))
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 1
