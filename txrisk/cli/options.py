"""Shared argparse option definitions. Each option has the same meaning in every command that accepts it."""

from datetime import date, datetime

DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
TIME_OPTION = {"type": datetime.fromisoformat, "metavar": "ISO_TIME"}

OPTIONS = {
    # Inputs
    "source": {
        "help": "Parquet input; for a stream of messages also kafka://SERVERS/TOPIC"
    },
    "acks": {"help": "feed of acknowledgements"},
    "verdicts": {"help": "table of fraud verdicts"},
    "data": {"help": "dataset folder with one NAME.parquet per table"},
    "name": {"help": "name of the query; leave out to list them all"},
    "statement": {"help": "Spark SQL over raw_transactions and fraud_alerts"},
    "contract": {"help": "JSON Schema file that messages must meet"},
    # Tables
    "archive": {"help": "archive table"},
    "alerts": {"help": "alerts table; by default fraud_alerts beside the archive"},
    "dead_letters": {"help": "table of rejected messages"},
    "alerts_topic": {"help": "feed folder or kafka://SERVERS/TOPIC for fraud alerts"},
    "dead_letters_topic": {
        "help": "feed folder or kafka://SERVERS/TOPIC for rejected messages"
    },
    "set_aside": {"help": "table for rows that cannot be used"},
    "target": {
        "help": "where to write the result; for publish also kafka://SERVERS/TOPIC"
    },
    "write_id": {"help": "name of this write; repeating a name adds nothing"},
    # Date ranges
    "first_day": {**DATE_OPTION, "help": "first UTC day to work on"},
    "last_day": {**DATE_OPTION, "help": "last UTC day to work on"},
    "days": {
        **DATE_OPTION,
        "nargs": "+",
        "help": "UTC days to work on; by default all",
    },
    # Scoring
    "models": {"help": "model folder"},
    "model": {
        "help": "a version in the model folder, 'released' to follow its log, an http(s) URL, or a placeholder"
    },
    "version": {"help": "name of a model version"},
    "threshold": {"type": float, "help": "lowest probability that is flagged"},
    "producer": {"help": "sender's name on the published messages"},
    "limit": {
        "type": int,
        "help": "flagged transactions per minute that are still normal",
    },
    # Training
    "id_column": {"help": "column that identifies an example"},
    "trees": {"type": int, "help": "number of boosted trees"},
    "max_depth": {"type": int, "help": "depth of each tree"},
    "fraud_weight": {"type": int, "help": "how many times a fraudulent example counts"},
    "max_depths": {"type": int, "nargs": "+", "help": "tree depths to try"},
    "fraud_weights": {"type": int, "nargs": "+", "help": "fraud weights to try"},
    "test_from": {**TIME_OPTION, "help": "start of the period that is held out"},
    "test_days": {
        "type": float,
        "help": "days of newest outcomes on which models are compared",
    },
    "at": {**TIME_OPTION, "help": "when this takes effect; by default now"},
    # Streaming
    "checkpoint": {"help": "folder from which the stream resumes"},
    "interval": {
        "help": "time between micro-batches, such as '1 second'; without it, catch up and stop"
    },
    "files_per_batch": {"type": int, "help": "most input files in one micro-batch"},
    "any_order": {
        "action": "store_true",
        "help": "take rows as they come instead of failing if the stream goes back",
    },
    "warm_start": {
        "metavar": "TABLE",
        "help": "archive, or snapshot of card states, to take the first state from",
    },
    "ordered_by": {"help": "timestamp column by which the feed is ordered before seq"},
    "seconds": {
        "type": int,
        "help": "how long to remember an id, or to wait for a late row",
    },
}
