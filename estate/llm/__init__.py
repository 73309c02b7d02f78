"""Text-corpus operators: tokenising, packing, duplicate removal, privacy and safety filters."""
