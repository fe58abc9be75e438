"""Ordered keyword rule sets used to classify tickets.

These are configuration: every classifier takes its rules as a parameter and
these lists are only the defaults.  Order matters everywhere: the first rule
with a matching term wins, regardless of where in the text the term occurs,
and terms match as plain substrings with no word boundaries.
"""

from __future__ import annotations

# Regular expression (case-insensitive search) marking a ticket as written by a
# monitoring or workflow tool rather than a person.
AUTOMATED_PATTERN = (
    "pagerduty|logic.?app|zabbix|monitoring|integration|automated|switch.*down|is down"
)

# Regular expression (case-insensitive search) for workflow-failure noise.
LOGIC_APP_PATTERN = "logic.?app"

# Upper-case phrases marking alert noise in located records.
NOISE_PHRASES = ["PAGERDUTY", "LOGIC APP", "FAILED LOGIC APP", "FAILED LOGIC", "LOGIC FAILURE"]

# Buildings searched for, in this order, in lower-cased text; and the default.
BUILDINGS = ["Nedderman Hall", "Wolf Hall", "Life Science", "University Hall",
             "Pickard Hall", "ERB", "COBA", "Davis Hall"]
DEFAULT_BUILDING = "Campus Wide/Other"

# Coarse issue types: (label, lower-case terms), first match wins; and the default.
ISSUE_TYPES = [
    ("Network/Wi-Fi", ["wifi", "network", "switch", "router", "connection", "internet"]),
    ("Cloud/Server", ["azure", "server", "host", "vm", "database", "zabbix"]),
    ("Security/Account", ["login", "account", "access", "password", "compromised", "mfa"]),
]
DEFAULT_ISSUE_TYPE = "General Technical"

# Fine issue groups: (label, upper-case terms), first match wins; and the default.
ISSUE_GROUPS = [
    ("Security / Compromised Accounts", ["COMPROMISED", "HACKED", "SECURITY BREACH"]),
    ("Security Alerts / Phishing", ["PHISHING", "MALWARE", "DEFENDER", "THREAT", "SPAM"]),
    ("Network Issues", ["NETWORK", "WIFI", "WI-FI", "INTERNET", "LATENCY", "ETHERNET"]),
    ("System Outages", ["OUTAGE", "DOWN", "NOT WORKING", "SERVICE DOWN"]),
    ("Login / Access Issues", ["LOGIN", "SIGN IN", "AUTH", "PASSWORD", "ACCESS", "LOCKED OUT", "LOCKED"]),
    ("Email Issues", ["EMAIL", "OUTLOOK", "MAILBOX"]),
    ("Phone / Communication Issues", ["PHONE", "CALL", "VOICEMAIL", "TEAMS CALL"]),
    ("Printing Issues", ["PRINTER", "PRINT", "PHAROS"]),
    ("VPN Issues", ["VPN"]),
    ("Application Issues", ["SOFTWARE", "APPLICATION", "APP ERROR", "MYMAV", "CANVAS", "SITECORE", "UTSHARE"]),
    ("Hardware Issues", ["HARDWARE", "LAPTOP", "DEVICE", "COMPUTER", "MONITOR", "PROJECTOR"]),
]
DEFAULT_ISSUE_GROUP = "Other / Uncategorized"

# Canonical incident descriptions: (target, upper-case phrases), first match
# replaces the whole text; otherwise the normalised text is kept.
CANONICAL_DESCRIPTIONS = [
    ("M365 DEFENDER INCIDENT ALERT", ["M365 DEFENDER ALERT", "DEFENDER INCIDENT ALERT"]),
    ("PASSWORD / ACCESS ISSUE", ["PASSWORD RESET", "ACCOUNT LOCKED", "LOCKED OUT"]),
    ("VPN ISSUE", ["VPN NOT WORKING"]),
    ("EMAIL ISSUE", ["OUTLOOK ISSUE"]),
]

# Labels of the alert/human split.
AUTOMATED_LABEL = "Automated"
HUMAN_LABEL = "Human-Reported"

# Priorities a well-formed extract uses.
PRIORITIES = ["P1", "P2", "P3", "P4"]

# Text the located extract's normaliser gives a missing value.
NULL_TOKEN = "NAN"

# Whole values replaced by a dash in printed summaries.
SENTINELS = ["nan", "None", "null"]
