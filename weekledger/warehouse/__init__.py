"""Warehouse loads that turn landed lines into clean events, latest readings and a calendar."""
