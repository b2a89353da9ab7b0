"""Fixed vocabulary of the rental-listing site and its cleaning rules.

Everything here is data, not logic: the values the cleaning chain and the
extractors must use to give the published results. Operators take these as
parameters, so another site or language only needs a different vocabulary.
All literals are Unicode NFC; decomposed input text does not match them.
"""

from __future__ import annotations

# The 16 raw fields of a listing item, in the order the crawler emits them.
RAW_FIELDS = (
    "Posting_id",
    "Title",
    "Address",
    "City",
    "District",
    "Ward",
    "Street",
    "Rental_price",
    "Room_area",
    "Bedrooms",
    "Toilets",
    "poster",
    "Posting_date",
    "Type_of_listing",
    "View",
    "Describe",
)

# Amenity lexicon: category -> keywords matched against description trigrams.
AMENITY_LEXICON = {
    "Interior": ["nội thất", "nhà bếp", "tủ"],
    "Exterior": ["ban công", "cửa sổ", "có sân"],
    "Facilities": ["wifi", "thang máy", "máy lạnh"],
    "Location": ["mặt tiền", "hẻm", "gần"],
    "Pricing": ["thương lượng", "ưu tiên", "hợp đồng"],
}

# Vietnamese stop words removed from description tokens before n-grams.
STOP_WORDS = [
    "và", "của", "là", "có", "trong", "với", "cho", "các",
    "về", "tại", "những", "một", "cái", "đã", "đến", "đi",
]

# Administrative words deleted from address parts, applied in this order.
STREET_TERMS = ["Đường"]
WARD_TERMS = ["Phường", "Xã"]
DISTRICT_TERMS = ["Quận", "Huyện"]
# Street, ward, commune, district and county: say what kind of place a name is, not which.
PLACE_WORDS = ["đường", "phường", "xã", "quận", "huyện"]

# Multiplier that turns the first number of a price text into a monthly rent.
PRICE_FACTOR = 1_000_000
#: Units in which prices are stated: thousand, million, billion.
PRICE_UNITS = {"nghìn": 1_000, "triệu": 1_000_000, "tỷ": 1_000_000_000}

# Id formats of the published dimensions: prefix and first number.
HOUSE_ID_PREFIX, HOUSE_ID_START = "H", 100
AMENITY_ID_PREFIX, AMENITY_ID_START = "AM", 1000

# Element paths of the site's detail-page layout (XPath subset, see
# rentlens.sources.html). Each field takes the first direct text node.
_MAIN = "//div[@class='dv-main-left']"
_META = _MAIN + "/div[7]/div[2]"
_CRUMB = "//div[@class='dv-bre']"
_FACTS = "//div[@class='dv-bds-ct']"

DETAIL_FIELD_PATHS = {
    "Posting_id": _META + "/div[4]/b",
    "Title": "//h1[@class='h2-title inhoa']",
    "Address": "//p[@class='p-map']",
    "City": _CRUMB + "/a[2]",
    "District": _CRUMB + "/a[3]",
    "Ward": _CRUMB + "/a[4]",
    "Street": _CRUMB + "/a[5]",
    "Rental_price": _FACTS + "/span[@class='price']",
    "Room_area": _FACTS + "/span[2]",
    "Bedrooms": _FACTS + "/span[3]",
    "Toilets": _FACTS + "/span[4]",
    "poster": "//div[@class='dv-info-mb']//span[@class='spname']/b",
    "Posting_date": _META + "/div/b",
    "Type_of_listing": _META + "/div[3]/b",
    "View": _META + "/div[5]/b",
}

# The description: every direct text node of these elements, in page order.
DESCRIPTION_PATH = _MAIN + "/div[3]/div[2]"

# Links to detail pages on an index page.
INDEX_LINK_PATH = "//div[@class='dv-bds']/div/h3/a"

# The site's own domain; links to other hosts are advertisements.
SITE_DOMAIN = "thuenha.example"
