"""Text corpus preparation for language model training. Not imported by the rest of ratemill."""

from ratemill.workers import register_pickle_by_value

register_pickle_by_value(__name__)
