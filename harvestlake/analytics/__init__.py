"""Export analytics by destination, commodity and time period."""
