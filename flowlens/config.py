"""Defaults shared by the traffic jobs.

The values below define the features and verdicts, so changing them changes
results: the window size, the address prefix of internal hosts, the byte limit
of a small packet, the length of the top-protocol lists and the two bounds of
the attack-score verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

# Window size of the detection job, in seconds.
WINDOW_SECONDS = 30
# Address prefix of internal hosts.
INTERNAL_PREFIX = "172.20.1."
# A packet shorter than this many bytes is small.
SMALL_PACKET_LIMIT = 100
# Length of the top-protocol lists.
TOP_K = 5
# Attack scores below the first bound are normal, above the second an attack.
NORMAL_BELOW = 0.48
ATTACK_ABOVE = 0.52

# Output order of the seven-class model, position 0 first.
CLASS_LABELS = (
    "ARP_spoofing",
    "Docker",
    "Exploit",
    "Hydra",
    "Nmap_sV",
    "Regular_traffic",
    "SQL_injection",
)
# The class that stands for normal traffic.
NORMAL_CLASS = "Regular_traffic"
# Name of the label entry that ends the multiclass manifest; it is no model input.
LABEL_NAME = "class2"

# HTTP methods that are not unusual; '' means no request.
USUAL_HTTP_METHODS = ("GET", "POST", "")

# Module names of the two alert streams.
MODULE_CLASS = "threat_detection"
MODULE_BINARY = "unknown_threat_detection"


@dataclass(frozen=True)
class FeatureOptions:
    """Parameters of the window features.

    ``skip_first``, ``loose_dst`` and ``float_codes_only`` restore three
    behaviours of the original ingest, for reproducing older feature rows:
    dropping each capture's first packet, matching the destination against
    the prefix as a regular expression, and counting only HTTP codes written
    as ``404.0``. ``packets_unique`` declares that the input already holds
    one row per packet (a landed packet table), which saves comparing them.
    """

    window_seconds: int = WINDOW_SECONDS
    prefix: str = INTERNAL_PREFIX
    small_limit: int = SMALL_PACKET_LIMIT
    top_k: int = TOP_K
    skip_first: bool = False
    loose_dst: bool = False
    float_codes_only: bool = False
    packets_unique: bool = False


DEFAULT_OPTIONS = FeatureOptions()
LEGACY_OPTIONS = FeatureOptions(skip_first=True, loose_dst=True, float_codes_only=True)
