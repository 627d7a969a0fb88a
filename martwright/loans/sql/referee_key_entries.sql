WITH prospects AS (FROM (${current_month_prospects}) WHERE flow = 'bureau' AND propno IS NOT NULL)
SELECT propno, 1 AS stage FROM (${listed_proposals}) ANTI JOIN prospects USING (propno)
UNION ALL
SELECT propno, unnest(repeat([2], enquiries)) FROM prospects
