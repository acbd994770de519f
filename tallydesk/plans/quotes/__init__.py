"""Parse travel insurers' JSON quote responses into tables."""
