"""Terms that flag the URLs of adult, gambling, drug, piracy and fraud sites."""

# Terms that almost never appear in the URL of a page worth training on.
STRICT_TERMS = (
    "blowjob",
    "buy followers",
    "camgirl",
    "camgirls",
    "cheap pills",
    "cvv dumps",
    "gangbang",
    "hentai",
    "keygen",
    "milf",
    "no deposit bonus",
    "porn",
    "porno",
    "sexcam",
    "warez",
    "xxx",
)

# Terms that also have benign uses. A weight of 3 is a strong signal and 2 is a weak one.
SOFT_TERMS = {
    "adult": 3,
    "bet": 2,
    "betting": 3,
    "bonus": 2,
    "buy": 2,
    "cams": 2,
    "casino": 3,
    "cheap": 2,
    "cialis": 3,
    "crack": 3,
    "dating": 2,
    "download": 2,
    "erotic": 3,
    "escort": 3,
    "escorts": 3,
    "fetish": 3,
    "free": 2,
    "gambling": 3,
    "girls": 2,
    "hookup": 3,
    "hot": 2,
    "jackpot": 3,
    "loans": 3,
    "naked": 3,
    "nude": 3,
    "nulled": 3,
    "payday": 3,
    "pharmacy": 2,
    "pills": 3,
    "poker": 3,
    "replica": 2,
    "roulette": 3,
    "sex": 3,
    "sexy": 3,
    "slots": 3,
    "spins": 2,
    "torrent": 3,
    "viagra": 3,
    "webcam": 2,
}
SOFT_SCORE_THRESHOLD = 6
