"""Listing vocabularies and column groups.

These values must match the listing site's labels exactly (Turkish text, no
trimming), so they are stated here as plain lists in the site's own order.
"""

from __future__ import annotations

# Room labels the site offers, mapped to (bedrooms, living rooms); a closed
# list, not a grammar. The studio counts as one bedroom and no living room.
ROOM_LABELS = {
    "Stüdyo (1+0)": (1.0, 0),
    "2+0": (2.0, 0),
    "1+1": (1.0, 1),
    "1.5+1": (1.5, 1),
    "2+1": (2.0, 1),
    "2.5+1": (2.5, 1),
    "2+2": (2.0, 2),
    "3+1": (3.0, 1),
    "3.5+1": (3.5, 1),
    "3+2": (3.0, 2),
    "4+1": (4.0, 1),
    "4+2": (4.0, 2),
    "5+1": (5.0, 1),
    "5+2": (5.0, 2),
    "6+1": (6.0, 1),
}

# Building-age labels and their ordinal codes: every age up to 5 is code 0.
AGE_CODES = {
    "0": 0, "1": 0, "2": 0, "3": 0, "4": 0, "5": 0,
    "6-10 arası": 1,
    "11-15 arası": 2,
    "16-20 arası": 3,
    "21-25 arası": 4,
    "26-30 arası": 5,
    "31 ve üzeri": 6,
}

# Named floors of a flat: basements (code 0), ground-level names (code 1) and
# the penthouse (code 9). Numbered floors are binned separately.
BASEMENT_FLOORS = ["Bodrum Kat", "Giriş Altı Kot 1", "Giriş Altı Kot 2", "Giriş Altı Kot 3"]
GROUND_FLOORS = ["Yüksek Giriş", "Bahçe Katı", "Giriş Katı", "Zemin Kat", "Müstakil"]
PENTHOUSE_FLOOR = "Çatı Katı"

# Label for a building of thirty or more storeys.
THIRTY_PLUS = "30 ve üzeri"

# Upper bounds of the storey bins: 1-5, 6-10, 11-15, 16-20, 21-25, 26-29, 30+.
STOREY_BIN_UPPER = [5, 10, 15, 20, 25, 29]

# Heating labels folded into heating groups.
HEATING_GROUPS = {
    "Kombi (Doğalgaz)": "Doğalgaz",
    "Doğalgaz Sobası": "Doğalgaz",
    "Merkezi": "Merkezi Sistem",
    "Merkezi (Pay Ölçer)": "Merkezi Sistem",
    "Kat Kaloriferi": "Merkezi Sistem",
    "Fancoil Ünitesi": "Merkezi Sistem",
    "Kombi (Elektrik)": "Elektrik / Klima",
    "Klima": "Elektrik / Klima",
    "Yerden Isıtma": "Yerden Isıtma",
    "Soba": "Soba",
    "Yok": "Yok",
}

# Yes / no amenity labels.
YES = "Evet"
NO = "Hayır"

AMENITY_COLUMNS = ["balkon", "asansor", "otopark", "esyali", "site_icerisinde"]

# Measures profiled by the numeric reports, in report order.
MEASURE_COLUMNS = ["fiyat", "brut_m2", "net_m2", "banyo_sayisi"]

# Numeric features correlated with the rent.
TARGET_FEATURES = ["brut_m2", "net_m2", "banyo_sayisi"]

# The thirteen categorical columns of the cleaned table.
CATEGORICAL_COLUMNS = [
    "mahalle", "oda_sayisi", "bina_yasi", "bulundugu_kat", "kat_sayisi",
    "balkon", "asansor", "otopark", "esyali", "site_icerisinde",
    "kullanim_durumu", "tapu_durumu", "isinma",
]

# Columns removed by cleaning, per reason.
METADATA_COLUMNS = ["baslik", "ilan_no", "ilan_sahibi", "telefon_is", "telefon_cep", "url", "tarih"]
CONSTANT_COLUMNS = ["evin_durumu", "il", "ilce", "emlak_tipi"]
CORRELATED_COLUMNS = ["brut_m2"]

DROP_GROUPS = {
    "metadata": METADATA_COLUMNS,
    "constant": CONSTANT_COLUMNS,
    "correlated": CORRELATED_COLUMNS,
}

# Columns the encoding step removes after profiling them.
PROFILE_ONLY_COLUMNS = ["kullanim_durumu", "tapu_durumu"]

TARGET = "fiyat"
LOG_TARGET = "fiyat_log"
STRATUM = "mahalle"

# Model presets compared on equal folds, in their report order.
MODEL_ORDER = ["forest", "randomised", "subsampled", "shallow", "plain", "tuned"]
