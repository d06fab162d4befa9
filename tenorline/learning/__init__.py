"""Models that improve on the static lexicon and rule-based sentence splitting."""
