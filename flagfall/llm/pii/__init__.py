"""PII detection in text, using regex patterns and a character-level BiLSTM-CRF for the cases they miss."""
