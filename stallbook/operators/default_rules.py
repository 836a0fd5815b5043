"""Default classification rules, used when the caller provides none."""

from stallbook.operators.rules import Rule, RuleList
from stallbook.schemas import PURCHASE, SALE

# The game's vendor and item keywords, in priority order (the first match wins):
# kind, vendor keyword, item keywords, profession, category.
# Each vendor ends with a catch-all rule (no item keywords), so later vendor keywords aren't tried.
_KEYWORDS = [
    (
        SALE,
        "armor and vehicles",
        ["ab-1", "eta-1", "flare s swoop", "xj-6", "basilisk war droid"],
        "Artisan",
        "Vehicle",
    ),
    (SALE, "armor and vehicles", ["bone"], "Armorsmith", "Bone Armor"),
    (SALE, "armor and vehicles", ["composite"], "Armorsmith", "Composite"),
    (SALE, "armor and vehicles", ["psg", "personal shield"], "Armorsmith", "PSG"),
    (SALE, "armor and vehicles", ["r.i.s."], "Armorsmith", "RIS"),
    (SALE, "armor and vehicles", ["tantel"], "Armorsmith", "Tantel"),
    (SALE, "armor and vehicles", [], "Armorsmith", None),
    (SALE, "buffbot", [], "Doctor", "Buff"),
    (SALE, "chef", [], "Chef", "Chef"),
    (SALE, "pets", ["egg"], "Bio-Engineer", "Incubation"),
    (SALE, "pets", [], "Bio-Engineer", "Pet"),
    (
        SALE,
        "pharmaceuticals",
        ["active", "coagulant", "fear release", "scent", "tensile"],
        "Bio-Engineer",
        "BE Tissue",
    ),
    (SALE, "pharmaceuticals", ["buff", "enhance"], "Doctor", "Buff Packs"),
    (SALE, "pharmaceuticals", ["small stimpack"], "Doctor", "Stimpack"),
    (SALE, "pharmaceuticals", ["hssiss"], "Combat Medic", "Dart"),
    (SALE, "pharmaceuticals", ["pet stimpack", "vitality"], "Bio-Engineer", "Stimpack"),
    (SALE, "pharmaceuticals", [], None, None),
    (SALE, "resources", [], "Artisan", "Resources"),
    (SALE, "weapons", ["carbine"], "Weaponsmith", "Carbine"),
    (SALE, "weapons", ["two-handed curved sword"], "Weaponsmith", "Two Hand"),
    (SALE, "weapons", ["curved sword"], "Weaponsmith", "One Hand"),
    (SALE, "weapons", ["rifle"], "Weaponsmith", "Rifle"),
    (SALE, "weapons", ["vibro knuckler"], "Weaponsmith", "Unarmed"),
    (
        SALE,
        "weapons",
        ["flame thrower", "flamethrower", "launcher pistol"],
        "Weaponsmith",
        "Commando",
    ),
    (SALE, "weapons", ["pistol", "dl44 xt"], "Weaponsmith", "Pistol"),
    (
        SALE,
        "weapons",
        ["long vibro axe", "nightsister energy lance"],
        "Weaponsmith",
        "Polearm",
    ),
    (SALE, "weapons", [], "Weaponsmith", None),
    (SALE, "world drops", ["[ca]", "[aa]"], "loot", "Tapes"),
    (SALE, "world drops", ["crystal", "pearl"], "loot", "Crystal"),
    (SALE, "world drops", ["geonosian power", "venom"], "loot", "Component"),
    (SALE, "world drops", ["holocron"], "loot", "Misc"),
    (SALE, "world drops", ["nightsister clothing"], "loot", "Schematic"),
    (SALE, "world drops", ["schematic"], "loot", "Schematics"),
    (SALE, "world drops", ["treasure map"], "loot", "Treasure Map"),
    (SALE, "world drops", ["carbine"], "loot", "Carbine"),
    (SALE, "world drops", ["two-handed curved sword"], "loot", "Two Hand"),
    (SALE, "world drops", ["curved sword"], "loot", "One Hand"),
    (SALE, "world drops", ["rifle"], "loot", "Rifle"),
    (SALE, "world drops", ["pistol", "dl44 xt"], "loot", "Pistol"),
    (
        SALE,
        "world drops",
        ["long vibro axe", "nightsister energy lance"],
        "loot",
        "Polearm",
    ),
    (SALE, "world drops", [], "loot", None),
    (PURCHASE, None, ["geonosian power cube"], None, "Component"),
    (PURCHASE, None, ["blood"], None, "Blood"),
    (PURCHASE, None, ["aurilian plant"], None, "Aurilian"),
    (PURCHASE, None, ["cpu>"], None, "Resources"),
]

# Priorities increase in steps of 10 to leave room for inserting rules.
DEFAULT_RULES = RuleList(
    Rule(10 * index, *row) for index, row in enumerate(_KEYWORDS, start=1)
)
