"""Jobs that turn raw text into training data: language ID, near-duplicate
removal, redaction, quality rules, licence scans, archives, source mixing,
chat formatting and sequence packing."""
