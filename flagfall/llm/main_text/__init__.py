"""Main text extraction for web pages, removing boilerplate repeated across pages from the same host."""
