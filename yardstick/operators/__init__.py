"""Lazy DataFrame operators over job runs and auction lots."""
