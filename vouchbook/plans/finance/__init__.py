"""Financial analysis of programme costs, referrer earnings and rewards that need review."""
