"""A small hand-written history dump with known lifetimes and scores.

Page titles, user names and addresses are made up for the tests; the
addresses come from the documentation ranges.
"""

GOLDEN_DUMP = """<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.10/" version="0.10" xml:lang="en">
  <siteinfo><sitename>Fixture</sitename></siteinfo>
  <page>
    <title>Alpha</title><ns>0</ns><id>1</id>
    <revision><id>101</id><timestamp>2020-10-12T00:00:00Z</timestamp><contributor><username>Ada</username><id>9</id></contributor><text bytes="3" xml:space="preserve">one</text></revision>
    <revision><id>102</id><parentid>101</parentid><timestamp>2020-10-12T01:00:00Z</timestamp><contributor><ip>192.0.2.7</ip></contributor><text>a &lt;/page&gt; b</text></revision>
    <revision><id>103</id><parentid>102</parentid><timestamp>2020-10-12T01:00:30Z</timestamp><contributor><username>Bo</username></contributor><minor/><text>one</text></revision>
  </page>
  <page>
    <title>Beta &amp; Gamma</title><ns>0</ns><id>2</id>
    <revision><id>201</id><timestamp>2020-10-12T02:00:00Z</timestamp><contributor><username>Bo</username></contributor></revision>
    <revision><id>203</id><parentid>202</parentid><timestamp>2020-10-12T02:10:00Z</timestamp><contributor deleted="deleted"/><text deleted="deleted"/></revision>
    <revision><id>202</id><parentid>201</parentid><timestamp>2020-10-12T02:10:00Z</timestamp><contributor><username>Ada</username></contributor></revision>
    <revision><id>204</id><parentid>203</parentid><timestamp>2020-10-12T02:30:00Z</timestamp><contributor><ip>192.0.2.7</ip></contributor></revision>
  </page>
  <page>
    <title>Talk:Alpha</title><ns>1</ns><id>3</id>
    <revision><id>301</id><timestamp>2020-10-12T03:00:00Z</timestamp><contributor><username>Ada</username></contributor></revision>
  </page>
  <page>
    <title>Delta</title><ns>0</ns><id>4</id>
    <revision><id>401</id><timestamp>2020-10-12T18:00:00Z</timestamp><contributor><username>192.0.2.7</username></contributor></revision>
  </page>
  <page>
    <title>Epsilon</title><ns>0</ns><id>5</id>
  </page>
  <page>
    <title>Zeta</title><ns>0</ns><id>6</id>
    <revision><id>601</id><timestamp>2020-10-12T10:00:00Z</timestamp><contributor><username></username><ip>2001:db8::1</ip></contributor></revision>
    <revision><id>602</id><parentid>601</parentid><timestamp>2020-10-12T19:00:00Z</timestamp><contributor><username>Cy</username></contributor></revision>
  </page>
  <page>
    <title>Eta</title><ns>0</ns><id>7</id>
    <revision><id>701</id><timestamp>2020-10-12T04:00:00Z</timestamp><contributor><username>Ada</username></contributor></revision>
    <revision><id>702</id><parentid>701</parentid><timestamp>2020-10-12T04:01:00Z</timestamp><contributor><username>Cy</username></contributor></revision>
    <revision><id>703</id><parentid>701</parentid><timestamp>2020-10-12T04:03:00Z</timestamp><contributor><username>Bo</username></contributor></revision>
  </page>
</mediawiki>
"""

# revision id -> (contributor, is_registered, live_seconds)
GOLDEN_LIFETIMES = {
    101: ("Ada", True, 3600),
    102: ("192.0.2.7", False, 30),
    103: ("Bo", True, 63993),
    201: ("Bo", True, 600),
    202: ("Ada", True, 0),
    203: (None, False, 1200),
    204: ("192.0.2.7", False, 58623),
    401: ("192.0.2.7", True, 2823),
    601: ("2001:db8::1", False, 32400),
    602: ("Cy", True, -777),
    701: ("Ada", True, 60),
    702: ("Cy", True, 120),
    703: ("Bo", True, 53043),
}

# Scores in stored order: name descending with NULL last.
GOLDEN_SCORES = [
    ("Cy", -657, -328.5, 2, True),
    ("Bo", 117636, 39212.0, 3, True),
    ("Ada", 3660, 1220.0, 3, True),
    ("2001:db8::1", 32400, 32400.0, 1, False),
    ("192.0.2.7", 61476, 20492.0, 3, True),
    ("192.0.2.7", 61476, 20492.0, 3, False),
    (None, 1200, 1200.0, 1, False),
]

# (revision_id, child_id, end_s - start_s) of the inner parent join.
GOLDEN_PARENT_PAIRS = {
    (101, 102, 3600),
    (102, 103, 30),
    (201, 202, 600),
    (202, 203, 0),
    (203, 204, 1200),
    (601, 602, 32400),
    (701, 702, 60),
    (701, 703, 180),
}

# (bin, is_registered, n) of the four-bin histogram of score_sum.
GOLDEN_HISTOGRAM = {
    (0, False, 1),
    (0, True, 2),
    (1, False, 1),
    (2, False, 1),
    (2, True, 1),
    (3, True, 1),
}


def write_text(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path
