"""Catalog of flow features, with their column names and aliases."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Feature:
    """A numeric feature with its table column name, message field name and CSV header aliases."""

    column: str
    name: str
    aliases: tuple[str, ...] = ()


Catalog = Sequence[Feature]

# The flow meter's 76 feature names in model order, each mapped to its known CSV header aliases.
_FEATURE_ALIASES = {
    "Flow Duration": [],
    "Total Fwd Packets": ["Tot Fwd Pkts"],
    "Total Backward Packets": ["Tot Bwd Pkts"],
    "Fwd Packets Length Total": ["TotLen Fwd Pkts", "Total Length of Fwd Packets"],
    "Bwd Packets Length Total": ["TotLen Bwd Pkts", "Total Length of Bwd Packets"],
    "Fwd Packet Length Max": ["Fwd Pkt Len Max"],
    "Fwd Packet Length Min": ["Fwd Pkt Len Min"],
    "Fwd Packet Length Mean": ["Fwd Pkt Len Mean"],
    "Fwd Packet Length Std": ["Fwd Pkt Len Std"],
    "Bwd Packet Length Max": ["Bwd Pkt Len Max"],
    "Bwd Packet Length Min": ["Bwd Pkt Len Min"],
    "Bwd Packet Length Mean": ["Bwd Pkt Len Mean"],
    "Bwd Packet Length Std": ["Bwd Pkt Len Std"],
    "Flow Bytes/s": ["Flow Byts/s"],
    "Flow Packets/s": ["Flow Pkts/s"],
    "Flow IAT Mean": [],
    "Flow IAT Std": [],
    "Flow IAT Max": [],
    "Flow IAT Min": [],
    "Fwd IAT Total": ["Fwd IAT Tot"],
    "Fwd IAT Mean": [],
    "Fwd IAT Std": [],
    "Fwd IAT Max": [],
    "Fwd IAT Min": [],
    "Bwd IAT Total": ["Bwd IAT Tot"],
    "Bwd IAT Mean": [],
    "Bwd IAT Std": [],
    "Bwd IAT Max": [],
    "Bwd IAT Min": [],
    "Fwd PSH Flags": [],
    "Bwd PSH Flags": [],
    "Fwd URG Flags": [],
    "Bwd URG Flags": [],
    "Fwd Header Length": ["Fwd Header Len"],
    "Bwd Header Length": ["Bwd Header Len"],
    "Fwd Packets/s": ["Fwd Pkts/s"],
    "Bwd Packets/s": ["Bwd Pkts/s"],
    "Packet Length Min": ["Min Packet Length", "Pkt Len Min"],
    "Packet Length Max": ["Max Packet Length", "Pkt Len Max"],
    "Packet Length Mean": ["Pkt Len Mean"],
    "Packet Length Std": ["Pkt Len Std"],
    "Packet Length Variance": ["Pkt Len Var"],
    "FIN Flag Count": ["FIN Flag Cnt"],
    "SYN Flag Count": ["SYN Flag Cnt"],
    "RST Flag Count": ["RST Flag Cnt"],
    "PSH Flag Count": ["PSH Flag Cnt"],
    "ACK Flag Count": ["ACK Flag Cnt"],
    "URG Flag Count": ["URG Flag Cnt"],
    "CWE Flag Count": ["CWE Flag Cnt"],
    "ECE Flag Count": ["ECE Flag Cnt"],
    "Down/Up Ratio": [],
    "Avg Packet Size": ["Average Packet Size", "Pkt Size Avg"],
    "Avg Fwd Segment Size": ["Fwd Seg Size Avg"],
    "Avg Bwd Segment Size": ["Bwd Seg Size Avg"],
    "Fwd Avg Bytes/Bulk": ["Fwd Byts/b Avg"],
    "Fwd Avg Packets/Bulk": ["Fwd Pkts/b Avg"],
    "Fwd Avg Bulk Rate": ["Fwd Blk Rate Avg"],
    "Bwd Avg Bytes/Bulk": ["Bwd Byts/b Avg"],
    "Bwd Avg Packets/Bulk": ["Bwd Pkts/b Avg"],
    "Bwd Avg Bulk Rate": ["Bwd Blk Rate Avg"],
    "Subflow Fwd Packets": ["Subflow Fwd Pkts"],
    "Subflow Fwd Bytes": ["Subflow Fwd Byts"],
    "Subflow Bwd Packets": ["Subflow Bwd Pkts"],
    "Subflow Bwd Bytes": ["Subflow Bwd Byts"],
    "Init Fwd Win Bytes": ["Init Fwd Win Byts", "Init_Win_bytes_forward"],
    "Init Bwd Win Bytes": ["Init Bwd Win Byts", "Init_Win_bytes_backward"],
    "Fwd Act Data Packets": ["Fwd Act Data Pkts", "act_data_pkt_fwd"],
    "Fwd Seg Size Min": ["min_seg_size_forward"],
    "Active Mean": [],
    "Active Std": [],
    "Active Max": [],
    "Active Min": [],
    "Idle Mean": [],
    "Idle Std": [],
    "Idle Max": [],
    "Idle Min": [],
}

CATALOG: Catalog = tuple(
    Feature(re.sub(r"\W+", "_", name.lower()), name, tuple(aliases))
    for name, aliases in _FEATURE_ALIASES.items()
)


def get_feature_columns(catalog: Catalog) -> tuple[str, ...]:
    """Return the catalog's column names in model order."""
    return tuple(feature.column for feature in catalog)


def build_alias_map(catalog: Catalog) -> dict[str, str]:
    """Map each feature name and alias to its column name."""
    return {
        alias: feature.column
        for feature in catalog
        for alias in (feature.name, *feature.aliases)
    }


FEATURES = get_feature_columns(CATALOG)

# The flow meter divides these by the duration, so they account for most invalid values.
RATES = ("flow_bytes_s", "flow_packets_s")
