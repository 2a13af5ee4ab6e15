"""Core DataFrame transformations that turn raw messages into topic table rows."""
