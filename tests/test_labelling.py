from random import Random

import pytest

from stallbook.operators import rules
from stallbook.operators.default_rules import DEFAULT_RULES
from stallbook.operators.labelling import classify_trades, strip_seller_tag
from stallbook.plans.maintenance import backfill_labels
from stallbook.queries.settings import create_store
from stallbook.schemas import LABEL_RULES_SCHEMA, PURCHASES, SALES
from stallbook.sources.tables import TableFolder
from tests.samples import NO_BREAK_SPACE
from tests.support import to_multiset, make_df, collect_tuples

TRADES_SCHEMA = "kind string, vendor string, item string"


def test_default_rules_match_literally_in_priority_order(spark):
    cases = {
        ("Armor and Vehicles", "Bone XJ-6"): ("Artisan", "Vehicle"),
        ("Armor and Vehicles", "Raisst"): ("Armorsmith", None),
        ("Chef Weapons", "Rifle"): ("Chef", "Chef"),
        ("Fine Carpets", "Leggings"): ("Bio-Engineer", "Incubation"),
        ("Pharmaceuticals", "Reactive Buff"): ("Bio-Engineer", "BE Tissue"),
        ("Pharmaceuticals", "Enhanced Small Stimpack"): ("Doctor", "Buff Packs"),
        ("Pharmaceuticals and Resources", "Ore"): (None, None),
        ("Weapons", "Two-Handed Curved Sword"): ("Weaponsmith", "Two Hand"),
        ("Weapons", "Launcher Pistol"): ("Weaponsmith", "Commando"),
        ("World Drops", "Nightsister Clothing Schematic"): ("loot", "Schematic"),
        ("World Drops", "Launcher Pistol"): ("loot", "Pistol"),
        ("World Drops", "Cap"): ("loot", None),
        ("Corner Shop", "Blood Rifle"): (None, None),
    }
    labelled = classify_trades(
        make_df(spark, TRADES_SCHEMA, [("sale", *names) for names in cases])
    )
    assert collect_tuples(labelled, "profession", "category") == list(cases.values())


def test_every_default_keyword_matches_its_own_rule(spark):
    cases = [
        (rule.kind, rule.vendor_keyword, keyword.upper(), rule.priority)
        for rule in DEFAULT_RULES.rules
        for keyword in rule.item_keywords or [""]
    ]
    labelled = classify_trades(make_df(spark, f"{TRADES_SCHEMA}, expected int", cases))
    assert len(DEFAULT_RULES.rules) == 45
    assert collect_tuples(labelled, "priority") == collect_tuples(labelled, "expected")


def test_rule_table_and_rule_list_return_same_matches(spark):
    rng = Random(5)

    def random_text(min_length, max_length):
        chars = rng.choices("aAbßs ", k=rng.randint(min_length, max_length))
        return None if rng.random() < 0.1 else "".join(chars)

    def random_keywords():
        return rng.choice(
            [None, [], *([random_text(2, 6), random_text(1, 5)] for _ in range(9))]
        )

    kinds = ["sale", "purchase"]
    rule_rows = [
        (n, rng.choice(kinds), random_text(0, 3), random_keywords(), None, str(n))
        for n in range(60)
    ]
    trade_rows = [
        (rng.choice(kinds), random_text(0, 6), random_text(0, 12)) for _ in range(800)
    ]
    trades = make_df(spark, TRADES_SCHEMA, trade_rows)
    rule_list = rules.RuleList(rules.Rule(*row) for row in reversed(rule_rows))
    rule_table = rules.RuleTable(make_df(spark, LABEL_RULES_SCHEMA, rule_rows))
    assert to_multiset(rule_table.with_first_match(trades)) == to_multiset(
        rule_list.with_first_match(trades)
    )
    assert to_multiset(rule_table.with_each_match(trades)) == to_multiset(
        rule_list.with_each_match(trades)
    )


@pytest.mark.parametrize(
    ("size", "form", "winner"),
    [
        (0, rules.RuleList, None),
        (rules.MAX_LISTED_RULES, rules.RuleList, 150),
        (5000, rules.RuleTable, 150),
    ],
)
def test_rules_from_table_supports_any_table_size(spark, size, form, winner):
    rule_rows = [(n, "sale", None, [f"<{n}>"], None, None) for n in range(size)]
    rule_set = rules.rules_from_table(make_df(spark, LABEL_RULES_SCHEMA, rule_rows))
    trade = make_df(spark, TRADES_SCHEMA, [("sale", "Shop", "<4000> <150>")])
    assert isinstance(rule_set, form)
    assert collect_tuples(classify_trades(trade, rule_set), "priority") == [(winner,)]


def test_strip_seller_tag_removes_one_trailing_tag_from_sales_only(spark):
    cases = {
        ("sale", f" Axe\t|{NO_BREAK_SPACE}O.X "): (" Axe", True),
        ("sale", "Axe | o.x | o.x"): ("Axe | o.x", True),
        ("sale", "| o.x"): ("", True),
        ("sale", "Axe | oxx "): ("Axe | oxx ", False),
        ("sale", "Axe | o.x Mk II"): ("Axe | o.x Mk II", False),
        ("sale", None): (None, False),
        ("purchase", "Axe | o.x"): ("Axe | o.x", False),
        (None, "Axe | o.x"): ("Axe | o.x", False),
    }
    cleaned = strip_seller_tag(make_df(spark, "kind string, item string", cases), "o.x")
    assert collect_tuples(cleaned, "item", "changed") == list(cases.values())


def test_backfill_changes_only_labels_and_is_idempotent(spark, odd_tables):
    tables = TableFolder(spark, odd_tables)
    store = create_store(tables, SALES, PURCHASES)
    rule_set = rules.rules_from_table(tables.rules)
    assert backfill_labels(store, rule_set).count() > 0
    assert backfill_labels(store, rule_set).count() == 0
    for table, source_df in ((SALES, tables.sales), (PURCHASES, tables.purchases)):
        non_label_columns = source_df.drop("profession", "category").columns
        assert to_multiset(store.read(table), *non_label_columns) == to_multiset(
            source_df, *non_label_columns
        )
        assert to_multiset(source_df.dropna()) <= to_multiset(
            store.read(table), *source_df.columns
        )
