"""Column expressions built only from Spark's own functions (no Python UDFs)."""

from klinika.functions.masking import mask_email, mask_phone
from klinika.functions.keys import dated_id, email_from_name, normalise_text, sequence_id

__all__ = ["mask_email", "mask_phone", "dated_id", "email_from_name", "normalise_text", "sequence_id"]
