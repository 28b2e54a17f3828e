"""Test suite for the library. All generated payments, accounts and messages are synthetic."""
