"""Domain values of the shop: traffic tags, page paths, products and channel rules.

Reports take these as parameter defaults; nothing inside an operator hard-codes them.
"""

from __future__ import annotations

# Paid search engines, their campaign names and the social source.
GSEARCH = "gsearch"
BSEARCH = "bsearch"
SOCIALBOOK = "socialbook"
NONBRAND = "nonbrand"
BRAND = "brand"
DESKTOP = "desktop"
MOBILE = "mobile"

# Referrers of the two search engines; a session with one of these and no
# utm tags arrived by organic search.
SEARCH_REFERRERS = ("https://www.gsearch.com", "https://www.bsearch.com")

# Page paths of the purchase path, in funnel order.
HOME = "/home"
LANDER_1 = "/lander-1"
PRODUCTS = "/products"
MRFUZZY = "/the-original-mr-fuzzy"
LOVEBEAR = "/the-forever-love-bear"
BIRTHDAYBEAR = "/the-birthday-party-panda"
MINIBEAR = "/the-pocket-travel-bear"
CART = "/cart"
SHIPPING = "/shipping"
BILLING = "/billing"
BILLING_2 = "/billing-2"
THANK_YOU = "/thank-you-for-your-order"

# Product ids and the short labels the reports use for them.
PRODUCT_LABELS = {1: "mrfuzzy", 2: "lovebear", 3: "birthdaybear", 4: "minibear"}
PRODUCT_IDS = (1, 2, 3, 4)

# Fallback segment label of the landing-page funnel for sessions that saw neither lander.
FALLBACK_SEGMENT = "uh oh... check logic"

# Length limits of the source schema.
NAME_LIMIT = 50
MESSAGE_LIMIT = 200
