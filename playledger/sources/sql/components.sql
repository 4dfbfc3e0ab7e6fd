-- From nodes(node) and links(node, other): the lowest node that each node can reach.
reached(node, label) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT links.other, reached.label FROM reached JOIN links USING (node)
    WHERE reached.label < links.other
),
components AS (SELECT node, min(label) AS component FROM reached GROUP BY node)
