(${listed_proposals}) UNION (${standard_prospects})
