"""Text corpus preparation for language model training: filtering, deduplication, sanitisation, mixing and encoding.

Nothing else in the library imports this subpackage.
"""

from ticketmill.session import register_pickle_by_value

register_pickle_by_value(__name__)
